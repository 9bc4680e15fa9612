"""Cuts and new orders of texts against plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickspark.llm import middles

#: Made-up texts: null, empty, marks inside, half marks at the cuts, several scripts, a long one.
TEXTS = [None, "", "x", "a<P>b", "a <S> b", "<M>", "<<<SP", "<P", "Zwei  Wörter\nund\n\nmehr ", "四五六 🙂🙂\r\nπ", " \n ", "naïve café " * 9_000]
ROWS = [(i, t) for i in range(40) for t in TEXTS] + [(None, "no id"), (7, "again"), (7, "again"), (-5, "minus")]


def parts(doc_id, text, seed="1"):
    text = text or ""
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(key[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(d % (len(text) + 1) for d in draw[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return "plain", None, None, text
    if draw[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_new_order_and_back(spark):
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in ROWS], "doc_id long, text string, form string, units int")
    got = middles.rearrange(docs).withColumn("back", middles.restored(F.col("output"), F.col("form"))).collect()
    want = [(i, len(t or ""), *parts(i, t), t or "") for i, t in ROWS]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_an_empty_table(spark):
    assert middles.rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_cuts_lie_between_units(unit):
    texts = [t or "" for t in TEXTS]
    begins = {
        "character": lambda t, i: True,
        "word": lambda t, i: i == 0 or t[i - 1] == "\n" or (t[i - 1] in " \r" and t[i] not in " \r\n"),
        "line": lambda t, i: i == 0 or t[i - 1] == "\n",
    }[unit]
    draws = np.random.default_rng(1).integers(0, 2**32, (len(texts), 2))
    units, cuts, at = middles.find_cuts([t.encode() for t in texts], draws, unit)
    for text, n, pair, places, draw in zip(texts, units, cuts, at, draws, strict=True):
        starts = [len(text[:i].encode()) for i in range(len(text)) if begins(text, i)] + [len(text.encode())]
        assert n == len(starts) - 1
        assert list(pair) == sorted(draw % (n + 1)) and list(places) == [starts[k] for k in pair]


def test_ranks_are_counts():
    symbols = np.random.default_rng(2).integers(0, 4, 1_000).astype(np.uint8)
    matrix, at = middles.WaveletMatrix(symbols), np.array([0, 1, 63, 64, 65, 512, 999, 1_000])
    for symbol in range(4):
        assert list(matrix.rank(symbol, at)) == [(symbols[:i] == symbol).sum() for i in at]
