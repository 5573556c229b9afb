"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards and labels every
position with a probability for each language.  A document pools the
log-probabilities of all its positions.  As no state passes from word to word,
equal words get equal labels, so each distinct word of a block is run once and
counts as often as it occurs.  The network is trained here by backpropagation
through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from stockledger.llm.sampling import learning_rows
from stockledger.llm.words import FOLDED, blocks

# Bounds of what the network learns each language from: about so many documents, chosen by hash, and
# their commonest words.  Every language has its own share, however rare it is.
DOCS_PER_LANGUAGE, WORDS_PER_LANGUAGE = 1_000, 15_000
HIDDEN = 12
STEPS = 16  # longer words are read in pieces of this many bytes
_RUN = 8192


@dataclass
class Direction:
    """Weights of one reading direction; gates lie side by side: update, reset, candidate."""

    bytes: np.ndarray
    state: np.ndarray


@dataclass
class ByteNetwork:
    languages: list[str]
    ahead: Direction
    back: Direction
    out: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.ahead.bytes, self.ahead.state, self.back.bytes, self.back.state, self.out, self.bias]


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(way: Direction, codes: np.ndarray, alive: np.ndarray, keep: bool = False):
    """States after each byte, (steps, words, hidden).  ``alive[t]``: words longer than t, the longest first."""
    h = way.state.shape[0]
    states = np.zeros((len(alive), len(codes), h), np.float32)
    before, gates = np.zeros((len(codes), h), np.float32), []
    for t, n in enumerate(alive):
        prior = before[:n]
        x = way.bytes[codes[:n, t]]
        pair = _sigmoid(x[:, :2 * h] + prior @ way.state[:, :2 * h])
        update, reset = pair[:, :h], pair[:, h:]
        fresh = np.tanh(x[:, 2 * h:] + (reset * prior) @ way.state[:, 2 * h:])
        states[t, :n] = prior + update * (fresh - prior)
        if keep:
            gates.append((prior, update, reset, fresh))
        before = states[t]
    return states, gates


def _unread(way: Direction, codes, alive, gates, upon):
    """Gradients of a direction's weights, given those of its states."""
    h = way.state.shape[0]
    of_bytes, of_state = np.zeros_like(way.bytes), np.zeros_like(way.state)
    later = np.zeros((len(codes), h), np.float32)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        prior, update, reset, fresh = gates[t]
        d = upon[t, :n] + later[:n]
        d_fresh = d * update * (1 - fresh ** 2)
        d_mixed = d_fresh @ way.state[:, 2 * h:].T
        d_pair = np.hstack([d * (fresh - prior) * update * (1 - update), d_mixed * prior * reset * (1 - reset)])
        of_state[:, :2 * h] += prior.T @ d_pair
        of_state[:, 2 * h:] += (reset * prior).T @ d_fresh
        np.add.at(of_bytes, codes[:n, t], np.hstack([d_pair, d_fresh]))
        later[:n] = d * (1 - update) + d_mixed * reset + d_pair @ way.state[:, :2 * h].T
    return of_bytes, of_state


def _laid_out(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Byte matrices of words sorted by falling length: forwards, backwards, and the words alive at each step."""
    steps = np.arange(lengths[0])
    inside = steps < lengths[:, None]
    ahead = data[np.where(inside, starts[:, None] + steps, 0)]
    back = data[np.where(inside, starts[:, None] + lengths[:, None] - 1 - steps, 0)]
    return ahead, back, inside.sum(axis=0)


def _positions(network: ByteNetwork, ahead, back, alive, keep=False):
    """States of both directions and log-probabilities at every position, (steps, words, ...)."""
    one, gates_one = _read(network.ahead, ahead, alive, keep)
    two, gates_two = _read(network.back, back, alive, keep)
    lengths = (np.arange(1, len(alive) + 1)[:, None] * (np.arange(len(ahead)) < alive[:, None])).max(axis=0)
    turned = np.maximum(lengths - 1 - np.arange(len(alive))[:, None], 0)  # a byte's step when read backwards
    both = np.concatenate([one, two[turned, np.arange(len(ahead))]], axis=2)
    logits = both @ network.out + network.bias
    logits -= logits.max(axis=2, keepdims=True)
    return both, logits - np.log(np.exp(logits).sum(axis=2, keepdims=True)), turned, gates_one, gates_two


def train_network(words: list[bytes], labels: np.ndarray, weights: np.ndarray, languages: list[str],
                  hidden: int = HIDDEN, rounds: int = 500, batch: int = 512, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled words, drawn in proportion to their weights."""
    rng = np.random.default_rng(seed)

    def normal(*shape, scale):
        return rng.normal(0, scale, shape).astype(np.float32)

    ways = [Direction(normal(256, 3 * hidden, scale=0.3), normal(hidden, 3 * hidden, scale=hidden ** -0.5)) for _ in range(2)]
    network = ByteNetwork(languages, *ways, normal(2 * hidden, len(languages), scale=0.3), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return network
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    chance = np.cumsum(weights / weights.sum())
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    for step in range(1, rounds + 1):
        drawn = np.minimum(np.searchsorted(chance, rng.random(batch)), len(words) - 1)
        drawn = drawn[np.argsort(-lengths[drawn], kind="stable")]
        ahead, back, alive = _laid_out(data, starts[drawn], lengths[drawn])
        both, logs, turned, gates_one, gates_two = _positions(network, ahead, back, alive, keep=True)
        error = np.exp(logs)
        error[:, np.arange(batch), labels[drawn]] -= 1
        error *= (np.arange(batch) < alive[:, None])[:, :, None] / alive.sum()
        error = error.astype(np.float32)
        upon = error @ network.out.T
        upon_back = np.zeros_like(upon[:, :, hidden:])
        np.add.at(upon_back, (turned, np.arange(batch)), upon[:, :, hidden:])
        gradients = [*_unread(network.ahead, ahead, alive, gates_one, upon[:, :, :hidden]),
                     *_unread(network.back, back, alive, gates_two, upon_back),
                     np.einsum("tnh,tnl->hl", both, error), error.sum(axis=(0, 1))]
        rate = 0.02 * min(1.0, 2 * (1 - step / (rounds + 1)))
        for p, g, (mean, square) in zip(network.parameters(), gradients, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return network


def word_evidence(network: ByteNetwork, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Mean log-probability of each language over all positions of each word."""
    pieces = -(-lengths // STEPS)
    owner = np.repeat(np.arange(len(starts)), pieces)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STEPS
    size = np.minimum(lengths[owner] - place, STEPS)
    order = np.argsort(-size, kind="stable")
    total = np.zeros((len(starts), len(network.languages)))
    for i in range(0, len(order), _RUN):
        own = order[i:i + _RUN]
        ahead, back, alive = _laid_out(data, starts[owner[own]] + place[own], size[own])
        logs = _positions(network, ahead, back, alive)[1]
        logs *= (np.arange(len(own)) < alive[:, None])[:, :, None]
        np.add.at(total, owner[own], logs.sum(axis=0))
    return total / lengths[:, None]


def _cut(word: bytes) -> list[bytes]:
    """A word's pieces, as they are read in scoring."""
    return [word[i:i + STEPS] for i in range(0, len(word), STEPS)]


def train_language(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> ByteNetwork:
    """Learn every language among the documents that ``learning_rows`` admits, from a bounded sample of each."""
    known = (docs.where(learning_rows(F.col(key)) & F.col(language).isNotNull() & F.col(text).isNotNull())
             .select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("label")))
    sizes = known.groupBy("label").agg(F.approx_count_distinct("key").alias("size"))  # one row a language
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(F.broadcast(sizes), "label").where(place * F.col("size") < DOCS_PER_LANGUAGE).dropDuplicates(["key"])
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    commonest = Window.partitionBy("label").orderBy(F.desc("times"), F.xxhash64("word"), "word")
    rows = (sample.select("label", F.explode(F.regexp_extract_all(folded, F.lit(r"[0-9a-z\x{80}-\x{10FFFF}]{1,64}"), 0)).alias("word"))
            .groupBy("label", "word").agg(F.count("*").alias("times"))
            .withColumn("rank", F.row_number().over(commonest)).where(F.col("rank") <= WORDS_PER_LANGUAGE)
            .orderBy("label", "rank").collect())
    languages = sorted({r["label"] for r in rows})
    pieces = [(piece, languages.index(r["label"]), r["times"]) for r in rows for piece in _cut(r["word"].encode())]
    labels = np.array([label for _, label, _ in pieces], np.int64)
    times = np.array([n for _, _, n in pieces], float)
    share = np.bincount(labels, times, len(languages))
    return train_network([piece for piece, _, _ in pieces], labels, times / share[labels] if pieces else times, languages)


def identify_language(docs: DataFrame, network: ByteNetwork, text: str = "text", column: str = "language") -> DataFrame:
    """Add a column with ``code`` and ``score``, the chance of that language.

    A null text, a text without a letter, and any text when no language was
    learnt are ``und`` with a score of 0.
    """
    @F.arrow_udf(T.StructType([T.StructField("code", T.StringType()), T.StructField("score", T.DoubleType())]))
    def judge(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for block in blocks(texts, FOLDED):
            total = np.zeros((len(block.counts), len(network.languages)))
            if len(block.hashes):
                _, first, same = np.unique(block.hashes, return_index=True, return_inverse=True)
                evidence = word_evidence(network, block.data, block.starts[first], block.ends[first] - block.starts[first])
                running = np.vstack([np.zeros((1, total.shape[1])), np.cumsum(evidence[same], axis=0)])
                total = running[block.begins + block.counts] - running[block.begins]
            total -= total.max(axis=1, keepdims=True)
            chance = np.exp(total) / np.exp(total).sum(axis=1, keepdims=True)
            best.append(chance.argmax(axis=1))
            score.append(chance.max(axis=1))
        codes = pa.array(network.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([codes, pa.array(np.concatenate(score))], ["code", "score"])

    found = judge(text) if network.languages else F.lit(None).cast("struct<code:string,score:double>")
    worded = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(network.languages))
    return docs.withColumn("__found", found).withColumn(column, F.struct(
        F.when(worded, F.col("__found.code")).otherwise("und").alias("code"),
        F.when(worded, F.col("__found.score")).otherwise(0.0).alias("score"))).drop("__found")
