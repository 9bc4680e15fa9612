"""Toxicity: a support vector machine on a subsequence string kernel.

A text is cut into sentences and these into words. Signs inside a word are left
out and single letters in a row are one word, so ``i.d.i.o.t`` and ``i d i o t``
are read as the word they spell. Two words are alike by the triples of letters
that occur in both in the same order, near each other: a triple weighs half as
much for each letter within it that does not belong to it. So a word with
inserted or left-out letters stays close to the original.

Comparing every word with every training word would grow with the training set.
The machine therefore knows words only by their likeness to a fixed number of
landmark words (the Nyström method). They are taken from the labelled texts:
those that tell toxic and other texts apart best, and common ones. A sentence is
the sum of its words.

Only whole texts are labelled, and most sentences of a toxic text are harmless.
Training starts with all of them and then keeps, as examples of toxicity, the
worst sentences of each toxic text. Copies of texts whose words have a letter too
many take part in it, of toxic and of other texts alike, so that the machine
learns how far such words may be from a landmark. A logistic function of a text's worst
sentence, the sum over its toxic ones and its length gives the score.

Null and empty texts have no sentence; they get the score of a text without any
toxic sentence. Every row is scored, repeated ones included.
"""

from __future__ import annotations

import pickle
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are read in chunks of about so many bytes, and words compared in groups, which bounds memory.
CHUNK_BYTES, WORDS_AT_ONCE = 1_000_000, 4_096
#: Scores of so many distinct words are kept from one chunk to the next.
MOST_KEPT = 400_000
#: Letters within which the three letters of a triple lie, and the weight of one letter between them.
SPAN, GAP_WEIGHT = 5, 0.5

_BEGIN, _END = 27, 28
_SPACE, _STOP, _SIGN = 64, 65, 66
#: Letters a-z are 0 to 25, digits 26, bytes of other letters 32 to 63.
_LETTER = np.full(256, _SIGN, np.uint8)
_LETTER[[9, 10, 11, 12, 13, 32]] = _SPACE
_LETTER[[ord(c) for c in ".!?"]] = _STOP
_LETTER[48:58] = 26
_LETTER[65:91] = _LETTER[97:123] = np.arange(26)
_LETTER[128:] = 32 + np.arange(128) % 32
_PLACES = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


@dataclass(frozen=True)
class Settings:
    """Parameters of training.

    ``max_rows`` and ``max_bytes`` bound the labelled texts that are used: they are
    drawn evenly by a hash of their id, whole, as many as fit. Of texts that are
    not toxic, training takes ``clean_sentences``. Scoring is not bounded.
    """

    max_rows: int = 3_000
    max_bytes: int = 8_000_000
    clean_sentences: int = 40_000
    telling_words: int = 160
    common_words: int = 32
    power: int = 4
    passes: int = 12
    penalty: float = 1e-4
    worst_sentences: int = 2


@dataclass(frozen=True)
class Words:
    """The words of some texts: distinct ones as letters, and where each occurs."""

    letters: np.ndarray  # of all distinct words, each between _BEGIN and _END
    lengths: np.ndarray  # of the distinct words, with both marks
    key: np.ndarray  # hash of each distinct word, ascending
    word: np.ndarray  # distinct word of each occurrence, in reading order
    sentence: np.ndarray  # sentence of each occurrence
    text: np.ndarray  # text of each sentence


def read_words(texts: list[bytes]) -> Words:
    """All words of the texts; sentences without a word are left out."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kind = _LETTER[joined]
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    ends = joined == 10
    ends[:-1] |= (kind[:-1] == _STOP) & (kind[1:] == _SPACE)  # a stop within a word ends nothing
    sentence_of = np.cumsum(ends, dtype=np.int32) - ends
    token_of = np.cumsum(kind == _SPACE, dtype=np.int32)
    at = np.flatnonzero(kind < _SPACE)
    none = np.empty(0, np.int64)
    if not len(at):
        return Words(none.astype(np.uint8), none, none.astype(np.uint64), none, none, none)
    first = np.flatnonzero(np.r_[True, token_of[at][1:] != token_of[at][:-1]])  # of each token, within `at`
    single = np.diff(np.r_[first, len(at)]) == 1
    follows = np.r_[False, single[1:] & single[:-1] & (sentence_of[at[first]][1:] == sentence_of[at[first]][:-1])]
    starts = first[~follows]
    sizes = np.diff(np.r_[starts, len(at)])
    codes = kind[at]
    place = np.arange(len(at)) - np.repeat(starts, sizes)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * _PLACES[place & 63] + (place >> 6).astype(np.uint64)
    spelled = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), starts)
    key, sample, word = np.unique(spelled, return_index=True, return_inverse=True)
    lengths = sizes[sample] + 2
    offsets = np.cumsum(lengths) - lengths
    letters = np.full(lengths.sum(), _END, np.uint8)
    letters[offsets] = _BEGIN
    inner = np.arange(sizes[sample].sum()) - np.repeat(np.cumsum(sizes[sample]) - sizes[sample], sizes[sample])
    letters[np.repeat(offsets + 1, sizes[sample]) + inner] = codes[np.repeat(starts[sample], sizes[sample]) + inner]
    found, sentence = np.unique(sentence_of[at[starts]], return_inverse=True)
    first_byte = at[starts[np.flatnonzero(np.r_[True, sentence[1:] != sentence[:-1]])]]
    return Words(letters, lengths, key, word, sentence, np.searchsorted(text_ends, first_byte))


def triples(letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, triple and weight of every three letters of a word that lie within ``SPAN``."""
    word = np.repeat(np.arange(len(lengths)), lengths)
    left = np.cumsum(lengths)[word] - np.arange(len(letters))  # letters from here to the word's end
    codes = letters.astype(np.int32)
    parts = []
    for middle, last in combinations(range(1, SPAN), 2):
        at = np.flatnonzero(left > last)
        key = (codes[at] << 12) | (codes[at + middle] << 6) | codes[at + last]
        parts.append((word[at], key, np.full(len(at), GAP_WEIGHT ** (last - 2), np.float32)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


class Landmarks:
    """Words that others are compared with."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray, power: int):
        self.letters, self.lengths, self.power = letters, lengths, power
        word, key, weight = triples(letters, lengths)
        order = np.argsort(key, kind="stable")
        self.word, self.weight = word[order], weight[order]
        self.starts = np.searchsorted(key[order], np.arange(2**18 + 1))
        self.norm = np.sqrt(np.bincount(word, weight**2, len(lengths)))

    def likeness(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Kernel of each word with each landmark, one row for each word."""
        word, key, weight = triples(letters, lengths)
        norm = np.sqrt(np.bincount(word, weight**2, len(lengths)))
        times = self.starts[key + 1] - self.starts[key]
        met = np.flatnonzero(times)
        times = times[met]
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - self.starts[key[met]], times)
        cell = np.repeat(word[met] * len(self.lengths), times) + self.word[entry]
        shared = np.bincount(cell, np.repeat(weight[met], times) * self.weight[entry], len(lengths) * len(self.lengths))
        shared = shared.reshape(len(lengths), -1) / np.maximum(norm[:, None] * self.norm, 1e-9)
        return shared**self.power

    def of_words(self, words: Words, weights: np.ndarray) -> np.ndarray:
        """``likeness @ weights`` for all distinct words, some thousand at a time."""
        cuts = np.cumsum(words.lengths)[WORDS_AT_ONCE - 1 :: WORDS_AT_ONCE]
        groups = range(WORDS_AT_ONCE, len(words.lengths), WORDS_AT_ONCE)
        pairs = zip(np.split(words.letters, cuts[: len(groups)]), np.split(words.lengths, groups), strict=True)
        return np.concatenate([self.likeness(letters, lengths) @ weights for letters, lengths in pairs])


@dataclass(frozen=True)
class Model:
    landmarks: Landmarks
    weights: np.ndarray  # of the landmarks, in a sentence's margin
    offset: float
    logistic: np.ndarray  # of a text's signs, the intercept last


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


def signs(margins: np.ndarray, text: np.ndarray, words: np.ndarray, texts: int) -> np.ndarray:
    """What the last step sees of each text: worst sentence, sum of toxic ones, both by length, length."""
    worst = np.full(texts, -1.0)
    np.maximum.at(worst, text, margins)
    toxic = np.bincount(text, np.maximum(0, margins + 1), texts)
    length = np.log1p(np.bincount(text, words, texts))
    return np.stack([np.clip(worst, -1, 3), np.log1p(toxic), np.log1p(toxic) * length / 8, length / 8, np.ones(texts)], axis=1)


def _fit_machine(x: np.ndarray, y: np.ndarray, w: np.ndarray, s: Settings) -> np.ndarray:
    """Weights of the squared-hinge machine by Newton steps from ``w``; both labels count alike."""
    cost = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    before = None
    for _ in range(s.passes):
        active = y * (x @ w) < 1
        if before is not None and (active == before).all():
            break
        before = active
        xa, ca = x[active], cost[active]
        w = np.linalg.solve((xa * ca[:, None]).T @ xa + s.penalty * np.eye(len(w), dtype=np.float32), (xa * ca[:, None]).T @ y[active])
    return w


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (y - p) - 1e-2 * w)
    return w


def disguised(text: bytes, draw: random.Random) -> bytes:
    """The text with a letter more inside each word of four letters or more."""
    def longer(word: re.Match) -> bytes:
        at = draw.randrange(1, len(word[0]))
        return word[0][:at] + bytes([draw.randrange(97, 123)]) + word[0][at:]

    return re.sub(rb"[A-Za-z\x80-\xff]{4,}", longer, text)


def with_disguised(texts: list[bytes], labels: list[int]) -> tuple[list[bytes], list[int]]:
    """The texts and disguised copies: of every toxic text, and of as many others."""
    draw = random.Random(1)
    toxic, other = ([i for i, y in enumerate(labels) if (y == 1) is kind] for kind in (True, False))
    copied = toxic + draw.sample(other, min(len(toxic), len(other)))
    return texts + [disguised(texts[i], draw) for i in copied], labels + [labels[i] for i in copied]


def _sentences(words: Words, taken: np.ndarray, marks: Landmarks, root: np.ndarray) -> np.ndarray:
    """Coordinates of the sentences ``taken``: the sums over their words, and a one for the offset."""
    occurs = taken[words.sentence]
    used, word = np.unique(words.word[occurs], return_inverse=True)
    letters = np.zeros(len(words.lengths), bool)
    letters[used] = True
    known = replace(words, letters=words.letters[np.repeat(letters, words.lengths)], lengths=words.lengths[used])
    coordinates = marks.of_words(known, root).astype(np.float32)
    sentence = (np.cumsum(taken) - 1)[words.sentence[occurs]]
    x = np.ones((taken.sum(), root.shape[1] + 1), np.float32)
    for i, column in enumerate(coordinates.T):
        x[:, i] = np.bincount(sentence, column[word], len(x))
    return x


def fit(texts: list[bytes], labels: list[int], s: Settings = Settings()) -> Model | None:
    """The machine for labelled texts (1: toxic); ``None`` if a label is missing among them."""
    if len(set(labels)) < 2:
        return None
    given = len(texts)
    texts, labels = with_disguised(texts, labels)
    y = np.asarray(labels)
    words = read_words(texts)
    text = words.text[words.sentence]
    once = np.unique((words.word * len(texts) + text)[text < given])  # each word once for each text
    pairs = once // len(texts), once % len(texts)
    n = len(words.lengths)
    toxic, clean = np.bincount(pairs[0], y[pairs[1]] == 1, n), np.bincount(pairs[0], y[pairs[1]] != 1, n)
    share, other = toxic / (y[:given] == 1).sum(), clean / (y[:given] != 1).sum()
    telling = np.argsort(-(share - other) / np.sqrt(share + other + 0.01), kind="stable")[: s.telling_words]
    chosen = np.union1d(telling, np.argsort(-(toxic + clean), kind="stable")[: s.common_words])
    ends = np.cumsum(words.lengths)
    letters = np.concatenate([words.letters[ends[i] - words.lengths[i] : ends[i]] for i in chosen])
    marks = Landmarks(letters, words.lengths[chosen], s.power)
    values, vectors = np.linalg.eigh(marks.likeness(letters, words.lengths[chosen]))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])  # likeness @ root: coordinates of a word
    bad = y[words.text] == 1
    taken = bad.copy()
    clean = np.flatnonzero(~bad)
    taken[np.random.default_rng(1).permutation(clean)[: s.clean_sentences]] = True
    x = _sentences(words, taken, marks, root.astype(np.float32))
    bad, text = bad[taken], words.text[taken]
    w = _fit_machine(x, np.where(bad, 1, -1).astype(np.float32), np.zeros(x.shape[1], np.float32), s)
    for _ in range(3):
        margins = x @ w
        order = np.lexsort((-margins, text))
        place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        worst = np.zeros(len(order), bool)
        worst[order] = place < s.worst_sentences
        used = ~bad | worst
        w = _fit_machine(x[used], np.where(bad[used], 1, -1).astype(np.float32), w, s)
    model = Model(marks, root @ w[:-1], float(w[-1]), np.empty(0))
    found = np.concatenate([Scorer(model).signs(chunk) for chunk in chunked(texts[:given])])
    return replace(model, logistic=_fit_logistic(found, (y[:given] == 1).astype(float)))


class Scorer:
    """Scores texts, and compares a word that comes again with the landmarks only once."""

    def __init__(self, model: Model | None):
        self.model = model
        self.keys, self.values = np.empty(0, np.uint64), np.empty(0)

    def _word_scores(self, words: Words) -> np.ndarray:
        if len(self.keys) > MOST_KEPT:
            self.keys, self.values = self.keys[:0], self.values[:0]
        at = np.searchsorted(self.keys, words.key)
        known = np.zeros(len(at), bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == words.key[at < len(self.keys)]
        out = np.empty(len(at))
        out[known] = self.values[at[known]]
        if not known.all():
            letters = words.letters[np.repeat(~known, words.lengths)]
            new = replace(words, letters=letters, lengths=words.lengths[~known])
            out[~known] = self.model.landmarks.of_words(new, self.model.weights)
            self.keys = np.insert(self.keys, at[~known], words.key[~known])
            self.values = np.insert(self.values, at[~known], out[~known])
        return out

    def signs(self, texts: list[bytes]) -> np.ndarray:
        words = read_words(texts)
        margins = np.bincount(words.sentence, self._word_scores(words)[words.word], len(words.text)) + self.model.offset
        return signs(margins, words.text, np.bincount(words.sentence, minlength=len(words.text)), len(texts))

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """Probability of toxicity for each text; 0 without a model."""
        if self.model is None:
            return np.zeros(len(texts))
        seen = [self.signs(chunk) @ self.model.logistic for chunk in chunked(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *seen]), -30, 30)))


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def train(labelled: DataFrame, settings: Settings = Settings()) -> Model | None:
    """Fit the machine to ``labelled`` (text, label 0 or 1, key: any id).

    Rows with another label or none are left out. One task fits it to the bounded
    number of texts that the settings allow. ``None`` if either label is missing.
    """
    s = settings
    rows = labelled.select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.col("label").cast("int").alias("label"), F.xxhash64("key").alias("draw"),
    ).where("label in (0, 1)")
    total = rows.count()
    if total > s.max_rows:  # draws are even over 64 bits
        rows = rows.where(F.pmod("draw", F.lit(1_000_000)) < int(1_000_000 * s.max_rows / total))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("draw", "text", "label")), strict=True)]
        found.sort()
        fits = np.cumsum([len(r[1]) for r in found]) <= s.max_bytes
        found = [r for r, fit_in in zip(found, fits, strict=True) if fit_in]
        model = fit([r[1] for r in found], [r[2] for r in found], s)
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    fitted = rows.repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else None


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs`` (doc_id, text), repeated rows included.

    Only the text decides a score. The model, whose size the settings fix, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            rated = scorer(_texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rated, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(rate, "doc_id long, score double")
