"""Toxicity scores from weak supervision.

1. A lexicon of words and word beginnings is mined from labelled documents:
   terms seen in toxic ones in more surroundings than chance allows.  Counting
   surroundings, not documents, keeps copies of one text from counting twice.
2. The lexicon is split among many voters; pattern voters join them.  Each
   votes for toxic where its terms are dense: one in a long text means little.
3. A generative label model estimates how accurate each voter is and how voters
   correlate, without labels, and gives every document of a sample a posterior.
4. A linear classifier over the density of single terms learns the posteriors and scores texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from stockledger.llm.sampling import chosen, learning_rows
from stockledger.llm.words import Block, blocks, byte_runs, mix

TOXIC = 0.7  # a document of this score or more is toxic
# Bounds of what is learnt from, chosen by hash: labelled documents of either
# label for the lexicon, documents for the label model, and terms.
TOXIC_DOCS, CLEAN_DOCS, MODEL_DOCS, TERMS = 1_000, 2_000, 6_000, 4_000
_BEGINNINGS = (4, 5, 6)
LIFT = 5.0  # a term's odds of standing in a toxic text, over those of any term
DENSE = 0.4  # hits in a hundred words that make a voter vote
_PARTS = 4  # voters for each kind of term
_KIND = np.uint64(0x2545F4914F6CDD1D)


def _terms(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """(words, hashes) of whole words and of the first 4, 5 and 6 bytes of longer ones."""
    found = [(np.arange(len(block.hashes)), block.hashes)]
    for kind, size in enumerate(_BEGINNINGS, 1):
        longer = np.flatnonzero(block.ends - block.starts > size)
        found.append((longer, mix(byte_runs(block, longer, size) + np.uint64(kind) * _KIND)))
    return found


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(f, T.LongType()) for f in ("term", "near")])))
def _terms_in_place(texts: pa.Array) -> pa.Array:
    """Each distinct term of a text with the word before it; ``term`` ends in its kind."""
    rows = []
    for block in blocks(texts):
        before = np.append(np.uint64(0), block.hashes[:-1])
        text_of = block.text_of.astype(np.uint64)
        found = _terms(block)
        own = np.concatenate([text_of[w] for w, _ in found])
        term = np.concatenate([(h & ~np.uint64(3)) | np.uint64(k) for k, (_, h) in enumerate(found)])
        near = np.concatenate([before[w] for w, _ in found])
        order = np.argsort(own, kind="stable")
        ends = np.cumsum(np.bincount(own.astype(np.int64), minlength=len(block.counts)))
        pairs = pa.StructArray.from_arrays([pa.array(x[order].view(np.int64)) for x in (term, near)], ["term", "near"])
        rows.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pairs))
    return pa.concat_arrays(rows) if rows else pa.array([], pa.list_(pa.struct([("term", pa.int64()), ("near", pa.int64())])))


def _log_chance(hits: np.ndarray, total: np.ndarray, share: float) -> np.ndarray:
    """Bound (Chernoff) on the log-probability of that many hits or more by chance."""
    rate = np.clip(hits / total, 1e-9, 1 - 1e-9)
    return -total * np.where(rate > share, rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)), 0)


def mine_lexicon(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> np.ndarray:
    """Hashes of the telling terms, sorted; their last two bits give the kind."""
    known = (labels.where(learning_rows(F.col(key)) & F.col(label).isNotNull())
             .groupBy(key).agg(F.max(label).alias("label")))
    sample = [chosen(docs.select(key, text), known.where(F.col("label") == v), key, n) for v, n in ((1, TOXIC_DOCS), (0, CLEAN_DOCS))]
    seen = (sample[0].unionByName(sample[1]).select("label", F.explode(_terms_in_place(text)).alias("t"))
            .select("label", "t.term", "t.near").distinct())
    counts = seen.groupBy("term").agg(F.sum(F.col("label").cast("long")).alias("hits"), F.count("*").alias("total"))
    sums = seen.groupBy("label").agg(F.count("*").alias("n")).collect()
    n = {r["label"]: r["n"] for r in sums}
    if not n.get(1):
        return np.zeros(0, np.uint64)
    share = n[1] / sum(n.values())
    least = LIFT * share / (1 - share + LIFT * share)
    rows = (counts.where((F.col("hits") >= 3) & (F.col("hits") >= least * F.col("total")))
            .orderBy(F.desc("hits"), "term").limit(10 * TERMS).collect())
    term, hits, total = (np.array([r[c] for r in rows], np.int64) for c in ("term", "hits", "total"))
    sure = _log_chance(hits, np.maximum(total, 1), min(share, 0.999)) < np.log(0.05 / sum(n.values()))
    return np.sort(term[sure][:TERMS].view(np.uint64))


def _text_terms(texts: pa.Array, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Distinct pairs of text and lexicon term, by text, with the term's density, and the number of texts.

    The density is the share of the words in per cent, as if 50 more words without hits followed.
    """
    owners, terms, words_in = [], [], [np.zeros(0, np.int64)]
    table = np.zeros(1 << 16, bool)
    table[lexicon >> np.uint64(48)] = True
    for block in blocks(texts):
        text_of = block.text_of + block.first
        for kind, (words, hashes) in enumerate(_terms(block)):
            hashes = (hashes & ~np.uint64(3)) | np.uint64(kind)
            maybe = np.flatnonzero(table[hashes >> np.uint64(48)])
            at = np.searchsorted(lexicon, hashes[maybe])
            right = lexicon[np.minimum(at, len(lexicon) - 1)] == hashes[maybe] if len(lexicon) else at < 0
            owners.append(text_of[words[maybe[right]]])
            terms.append(at[right])
        words_in.append(block.counts)
    words_in = np.concatenate(words_in)
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), len(words_in)
    (text_of, term), times = np.unique(np.stack([np.concatenate(owners), np.concatenate(terms)]), axis=1, return_counts=True)
    return text_of, term, 100 * times / (words_in[text_of] + 50), len(words_in)


_MASKED = r"\b[A-Za-z]+[*@$]+[A-Za-z]+\b"


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior chance of the positive class for each row of 0/1 votes.

    Each class has its own rate for every voter, which gives the accuracies;
    a shared covariance within the classes holds the correlations, so voters
    that tend to agree count less, and those that always do count as one.
    Fitted by expectation maximisation from the start that two votes are right.
    """
    votes = np.unique(votes.astype(float), axis=1)
    posterior = np.where(votes.sum(axis=1) >= 2, 0.9, 0.05)
    for _ in range(rounds):
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        rates = [(weight @ votes + 0.01) / (weight.sum() + 1) for weight in (1 - posterior, posterior)]
        spread = sum((votes - rate).T @ ((votes - rate) * weight[:, None])
                     for rate, weight in zip(rates, (1 - posterior, posterior))) / len(votes)
        spread += np.eye(votes.shape[1]) * 0.01
        slope = np.linalg.solve(spread, rates[1] - rates[0])
        odds = (votes - (rates[0] + rates[1]) / 2) @ slope + np.log(prior / (1 - prior))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            return new
        posterior = new
    return posterior


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text_of, terms, density, n = _text_terms(texts, self.lexicon)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(text_of, self.weights[terms] * density, n), -30, 30)))


def _linear(text_of, terms, density, n_terms: int, target: np.ndarray, rounds: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on the density of terms; no term speaks for the negative class."""
    weights, bias = np.full(n_terms, 0.5), -2.0
    square, square_bias = np.full(n_terms, 1e-8), 1e-8
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(text_of, weights[terms] * density, len(target)), -30, 30))) - target
        slope = np.bincount(terms, error[text_of] * density, n_terms) / len(target) + penalty * weights / len(target)
        square += slope ** 2
        square_bias += error.mean() ** 2
        weights = np.maximum(weights - 0.5 * slope / np.sqrt(square), 0)
        bias -= 0.5 * error.mean() / np.sqrt(square_bias)
    return weights, float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from bounded samples of the documents that ``learning_rows`` admits."""
    lexicon = mine_lexicon(docs, labels, key, text, label)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("term", T.IntegerType()), T.StructField("density", T.DoubleType())])))
    def found(texts: pa.Array) -> pa.Array:
        text_of, terms, density, n = _text_terms(texts, shared.value)
        edges = np.searchsorted(text_of, np.arange(n + 1))
        pairs = pa.StructArray.from_arrays([pa.array(terms, pa.int32()), pa.array(density)], ["term", "density"])
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pairs)

    sample = chosen(docs.select(key, text), docs.where(learning_rows(F.col(key))).select(key), key, MODEL_DOCS)
    body = F.coalesce(F.col(text), F.lit(""))
    letters = F.length(F.regexp_replace(body, "[^A-Za-z]", ""))
    # Pattern voters: mostly capitals, masked letters, many exclamation marks.
    patterns = [F.length(F.regexp_replace(body, "[^A-Z]", "")) * 2 > letters, body.rlike(_MASKED),
                F.length(F.regexp_replace(body, "[^!]", "")) * 50 > F.length(body)]
    rows = sample.select(found(text).alias("terms"), F.array(*patterns).alias("patterns")).collect()
    text_of = np.repeat(np.arange(len(rows)), [len(r["terms"]) for r in rows])
    terms = np.array([t["term"] for r in rows for t in r["terms"]], np.int64)
    density = np.array([t["density"] for r in rows for t in r["terms"]])
    if not len(terms):
        return ToxicityModel(lexicon, np.zeros(len(lexicon)), -5.0)
    voter_of = ((lexicon & np.uint64(3)) * np.uint64(_PARTS) + (lexicon >> np.uint64(2)) % np.uint64(_PARTS)).astype(np.int64)
    votes = np.zeros((len(rows), 4 * _PARTS))
    np.add.at(votes, (text_of, voter_of[terms]), density)
    posterior = label_model(np.hstack([votes >= DENSE, np.array([r["patterns"] for r in rows], float)]))
    return ToxicityModel(lexicon, *_linear(text_of, terms, density, len(lexicon), posterior))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "toxicity") -> DataFrame:
    """Add each text's chance, from 0 to 1, of being toxic.  A null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn(column, score(text))
