"""Quality classifier: logistic regression on hashed word n-grams.

Features of a text are counts of hashed n-grams over its tokens (runs of
letters and digits, or of punctuation; ASCII case ignored):

* single tokens and pairs of neighbouring tokens;
* triples of token forms. A form says how a word is written (lower case,
  capitalised, all capitals, digits), whether it repeats the token before it,
  or which punctuation it is. Forms carry over to words never seen in training.

The weights are fitted with follow-the-regularised-leader updates (FTRL-
Proximal), whose L1 term keeps most of them at zero. The labelled rows are dealt
to a fixed number of learners; each passes over its own share, and the driver
averages their weights. A score is the sparse dot product of a text's mean
feature counts with the weights, put through the logistic function.

Hashing and scoring run as NumPy operations over the bytes of many texts at
once. Null and empty texts have no features and get the score of the intercept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are hashed in chunks of about so many bytes, which bounds memory.
CHUNK_BYTES = 2_000_000

_SPACE, _WORD, _MARK = 0, 1, 2
_KIND = np.full(256, _MARK, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32, 0]] = _SPACE
_KIND[np.r_[48:58, 65:91, 97:123, 128:256]] = _WORD
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
_PAIR, _TRIPLE = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


@dataclass(frozen=True)
class Settings:
    """Parameters of training.

    ``max_rows`` bounds the labelled rows that are used: beyond it, rows are
    drawn evenly by a hash of their id. Scoring is not bounded.
    """

    bits: int = 18
    max_rows: int = 20_000
    learners: int = 6
    passes: int = 6
    scale: float = 30.0
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def _mixed(h: np.ndarray, bits: int) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h >> np.uint64(64 - bits)).astype(np.int64)


def hashed_ngrams(texts: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in order, and how many each text has."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    kind = _KIND[joined]
    first = (kind != _SPACE) & (kind != np.r_[np.uint8(_SPACE), kind[:-1]])
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    began = np.zeros(len(joined), np.int64)
    began[starts] = starts
    place = np.arange(len(joined)) - np.maximum.accumulate(began)
    codes = _CODES[_LOWER[joined]] * _PLACES[place & 63]
    codes[kind == _SPACE] = 0
    word = np.add.reduceat(codes, starts)
    capitals = np.add.reduceat(((joined >= 65) & (joined <= 90)).astype(np.int32), starts)
    digits = np.add.reduceat(((joined >= 48) & (joined <= 57)).astype(np.int32), starts)
    form = np.where(digits > 0, 3, np.minimum(capitals, 2)).astype(np.uint64)
    form = np.where(kind[starts] == _MARK, word, form + np.uint64(10))
    owner = np.searchsorted(ends, starts, side="right")
    same = np.r_[False, owner[1:] == owner[:-1]]
    form[1:][same[1:] & (word[1:] == word[:-1])] += np.uint64(100)
    before, earlier = np.r_[word[:1], word[:-1]], np.r_[form[:1], form[:-1]]
    third = np.r_[earlier[:1], earlier[:-1]]
    pair = word * _PAIR + before
    triple = (form * _TRIPLE + earlier) * _TRIPLE + third + np.uint64(5)
    whole = np.r_[False, False, owner[2:] == owner[:-2]][: len(owner)]
    pair[~same], triple[~whole] = 1, 2  # a text's first token has no neighbour, and its second only one
    features = np.stack([_mixed(word, bits), _mixed(pair, bits), _mixed(triple, bits)], axis=1).ravel()
    return features, 3 * np.bincount(owner, minlength=len(texts))


def chunked(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], s: Settings) -> np.ndarray:
    """FTRL-Proximal weights; the last one is the intercept's.

    An example is (feature numbers, their values); features are distinct.
    """
    z = np.zeros(2**s.bits + 1)
    n = np.zeros(2**s.bits + 1)

    def weights(at):
        zi = z[at]
        return np.where(np.abs(zi) <= s.l1, 0, -(zi - np.sign(zi) * s.l1) / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2))

    for _ in range(s.passes):
        for (at, x), y in zip(examples, labels, strict=True):
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            root = np.sqrt(n[at])
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / s.alpha * w
    return weights(np.arange(len(z)))


def example(features: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of one text with their scaled mean counts, and the intercept."""
    at, counts = np.unique(features, return_counts=True)
    return np.r_[at, 2**s.bits], np.r_[counts * (s.scale / max(1, len(features))), 1.0]


def scores(texts: list[bytes], weights: np.ndarray, s: Settings) -> np.ndarray:
    """Probability of good quality for each text."""
    out = []
    for chunk in chunked(texts):
        features, counts = hashed_ngrams(chunk, s.bits)
        sums = np.zeros(len(chunk))
        if len(features):
            full = counts > 0
            sums[full] = np.add.reduceat(weights[features], (np.cumsum(counts) - counts)[full])
        out.append(weights[-1] + s.scale * sums / np.maximum(1, counts))
    return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -35, 35))) if out else np.empty(0)


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def train(labelled: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """Fit the weights to ``labelled`` (text string, label 0 or 1, key: any id).

    Rows with another label or none are left out. Without any labelled row, all
    weights are zero and every score is 0.5.
    """
    s = settings
    rows = labelled.select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.col("label").cast("int").alias("label"),
        F.xxhash64("key").alias("draw"),
    ).where("label in (0, 1)")
    total = rows.count()
    if total > s.max_rows:  # draws are even over 64 bits
        rows = rows.where(F.pmod("draw", F.lit(1_000_000)) < int(1_000_000 * s.max_rows / total))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            parts = []
            for chunk in chunked(_texts(batch.column("text"))):
                features, counts = hashed_ngrams(chunk, s.bits)
                parts += [example(f, s) for f in np.split(features, np.cumsum(counts)[:-1])]
            rows += zip(batch.column("draw").to_pylist(), batch.column("label").to_pylist(), parts, strict=True)
        if rows:
            rows.sort(key=lambda r: r[0])
            weights = fit_ftrl([r[2] for r in rows], [r[1] for r in rows], s)
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_pydict(
                {"at": [at.astype("<i4").tobytes()], "weights": [weights[at].astype("<f4").tobytes()], "rows": [len(rows)]}
            )

    learnt = rows.repartition(s.learners, "draw").mapInArrow(learn, "at binary, weights binary, rows long").collect()
    weights = np.zeros(2**s.bits + 1)
    for r in learnt:  # few weights of a learner are not zero
        weights[np.frombuffer(r["at"], "<i4")] += np.frombuffer(r["weights"], "<f4") * (r["rows"] / sum(x["rows"] for x in learnt))
    return weights


def score(docs: DataFrame, weights: np.ndarray, settings: Settings = Settings()) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs`` (doc_id, text), repeated rows included.

    Only the text decides a score. The weights, whose size the settings fix,
    are broadcast.
    """
    s = settings
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rated = scores(_texts(batch.column("text")), shared.value, s)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rated, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(rate, "doc_id long, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, settings: Settings = Settings(), least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, columns unchanged."""
    s = settings
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def rated(text: pa.Array) -> pa.Array:
        return pa.array(scores(_texts(text), shared.value, s), pa.float64())

    return docs.where(rated(F.coalesce(docs["text"], F.lit("")).cast("binary")) >= least)
