"""DartMinHash: weighted MinHash signatures from hashed darts.

Every element owns a region of the plane whose width is its weight.  Darts hit
the region at random times that only depend on the element, each aimed at one
of k coordinates.  A coordinate keeps its earliest dart.  Two sets agree in a
coordinate with a probability equal to their weighted Jaccard similarity,
because the earliest dart of their union lies in the intersection with just
that probability.  A set needs about k log k darts however many elements it
has, so long texts cost little more than reading them.
"""

from __future__ import annotations

import numpy as np

from stockledger.llm.words import mix

_DART = np.uint64(0xD1342543DE82EF95)
_LAYER = np.uint64(0xA0761D6478BD642F)
_LANE = np.uint64(0xE7037ED1A0B428DB)


def _throw(regions, layer, weight, owner, until, k, earliest) -> None:
    """Throw each region's darts, up to its owner's time limit.

    Time is cut into epochs [0, 2), [2, 4), [4, 8) and so on.  An epoch of
    length n has n lanes of rate 1/n each, so that a few passes throw all of
    its darts, also where a small set needs thousands from one region.
    """
    epoch = 0
    while len(regions):
        begin, lanes = (0, 1) if epoch == 0 else (1 << epoch, 1 << epoch)
        end = 2 << epoch
        lane = np.tile(np.arange(lanes, dtype=np.uint64), len(regions))
        seed = np.repeat(regions, lanes) + lane * _LANE + np.uint64(epoch)
        own = np.repeat(owner, lanes)
        stop = np.minimum(until, end)[own]
        place = np.repeat(np.arange(len(regions)), lanes) if weight is not None else None
        time = np.full(len(seed), float(begin))
        while len(seed):
            seed = seed + _DART
            drawn = mix(seed)
            time = time - lanes * np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53)
            live = np.flatnonzero(time < stop)
            seed, time, own, stop, drawn = seed[live], time[live], own[live], stop[live], drawn[live]
            aim = drawn * _DART
            slot = own * k + (((aim >> np.uint64(40)) * np.uint64(k)) >> np.uint64(24)).astype(np.int64)
            if weight is None:
                np.minimum.at(earliest, slot, time)
            else:
                place = place[live]
                height = layer[place] + (mix(aim) >> np.uint64(11)) * 2.0 ** -53
                hit = height < weight[place]
                np.minimum.at(earliest, slot[hit], time[hit])
        more = until[owner] > end
        regions, owner = regions[more], owner[more]
        if weight is not None:
            layer, weight = layer[more], weight[more]
        epoch += 1


def signatures(elements: np.ndarray, counts: np.ndarray, k: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of many sets, one row of ``k`` dart times each.

    ``elements`` holds the 64-bit elements of all sets one after another and
    ``counts`` how many each has.  Without ``weights`` every element weighs 1
    and repeats do not matter.  Elements of weight 0 are no elements.  A set
    without elements has a row of infinities.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    layer = None
    if weights is not None:
        layers = np.ceil(weights).astype(np.int64)
        layer = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
        elements, owner, weights = (np.repeat(x, layers) for x in (elements, owner, weights))
        elements = elements + layer.astype(np.uint64) * _LAYER
    earliest = np.full(len(counts) * k, np.inf)
    mass = np.bincount(owner, minlength=len(counts)).astype(float)
    until = np.where(mass > 0, k * (np.log(k) + 3.0) / np.maximum(mass, 1), 0.0)
    regions = mix(elements)
    while len(regions):
        _throw(regions, layer, weights, owner, until, k, earliest)
        open_sets = np.isinf(earliest.reshape(-1, k)).any(axis=1)
        again = open_sets[owner]
        if not again.any():
            break
        regions, owner = regions[again], owner[again]
        if weights is not None:
            layer, weights = layer[again], weights[again]
        until = until * 2
    return earliest.reshape(-1, k)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive coordinates; equal bands get equal keys."""
    parts = np.ascontiguousarray(signature).view(np.uint64).reshape(len(signature), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _LAYER, parts.shape[:2])
    for j in range(parts.shape[2]):
        key = mix(key + parts[:, :, j])
    return key.view(np.int64)
