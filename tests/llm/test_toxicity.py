"""The string kernel against a direct computation, and what the machine learns from made-up sentences."""

import random
from itertools import combinations

import numpy as np
import pytest

from tickspark.llm import toxicity

#: Mild insults, made up for the test; the machine knows none of them beforehand.
INSULTS = ["blockhead", "nitwit", "dimwit", "halfwit", "numbskull"]
PLAIN = "the river runs past old houses where people bake bread every morning and talk about rain wind blocks of wood heads".split()


def text(draw, toxic, sentences=8):
    out = [draw.choices(PLAIN, k=draw.randrange(3, 12)) for _ in range(sentences)]
    for sentence in draw.sample(out, 2) if toxic else []:
        sentence.insert(draw.randrange(len(sentence)), draw.choice(INSULTS))
    return " ".join(" ".join(s).capitalize() + draw.choice(".!?") for s in out)


@pytest.fixture(scope="module")
def model():
    draw = random.Random(1)
    labels = [i % 4 == 0 for i in range(400)]
    return toxicity.fit([text(draw, t).encode() for t in labels], [int(t) for t in labels])


def spelled(words, i):
    ends = np.cumsum(words.lengths)
    return "".join(chr(97 + c) for c in words.letters[ends[i] - words.lengths[i] + 1 : ends[i] - 1])


def test_words_and_sentences():
    texts = ["One two. t.h.r.e.e f o u r! Two", "", "...", "no stop\nthree"]
    words = toxicity.read_words([t.encode() for t in texts])
    read = [(spelled(words, w), int(s)) for w, s in zip(words.word, words.sentence, strict=True)]
    assert read == [("one", 0), ("two", 0), ("three", 1), ("four", 1), ("two", 2), ("no", 3), ("stop", 3), ("three", 4)]
    assert list(words.text) == [0, 0, 0, 3, 3]


def test_kernel_is_the_sum_over_common_triples():
    def features(word):
        word, found = f"^{word}$", {}
        for places in combinations(range(len(word)), 3):
            if places[2] - places[0] < toxicity.SPAN:
                found.setdefault("".join(word[i] for i in places), []).append(toxicity.GAP_WEIGHT ** (places[2] - places[0] - 2))
        return found

    names = ["idle", "idol", "ixdle", "banana", "a"]
    words = toxicity.read_words([" ".join(names).encode()])
    order = [spelled(words, i) for i in range(len(names))]
    got = toxicity.Landmarks(words.letters, words.lengths, 1).likeness(words.letters, words.lengths)
    for i, one in enumerate(map(features, order)):
        for j, two in enumerate(map(features, order)):
            size = [np.sqrt(sum(w * w for ws in f.values() for w in ws)) for f in (one, two)]
            assert got[i, j] == pytest.approx(sum(sum(one[t]) * sum(two[t]) for t in one.keys() & two.keys()) / np.prod(size))


def test_held_out_texts(model):
    draw = random.Random(2)
    labels = np.array([i % 3 == 0 for i in range(300)])
    found = toxicity.Scorer(model)([text(draw, t).encode() for t in labels]) >= 0.3
    assert found[labels].mean() > 0.97 and found[~labels].mean() < 0.03


def test_disguised_insults(model):
    score = toxicity.Scorer(model)
    for insult in ("n.i.t.w.i.t", "n i t w i t", "nitxwit", "NIT-WIT", "numbskulll", "d*i*m*w*i*t"):
        hidden = f"The river runs past. You are a {insult} and a {insult}. People bake bread."
        assert score([hidden.encode()])[0] >= 0.3, insult
    assert score([b"The river runs past. You are a baker and a poet. People bake bread."])[0] < 0.3


def test_scores_of_a_table(spark, model):
    draw = random.Random(5)
    bad = text(draw, True)
    rows = [(1, None), (2, ""), (3, bad), (3, bad), (None, bad), (4, "bread " * 200_000), (5, "... !"), (6, "x" * 300_000)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in rows], "doc_id long, text string, score double")
    got = toxicity.score(docs, model).collect()
    assert sorted((r.doc_id or 0, r.score >= 0.3) for r in got) == [
        (0, True), (1, False), (2, False), (3, True), (3, True), (4, False), (5, False), (6, False)]
    assert len({r.score for r in got if r.doc_id in (3, None)}) == 1
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_training_on_a_table(spark):
    draw = random.Random(6)
    rows = [(i, text(draw, i % 4 == 0), int(i % 4 == 0)) for i in range(200)] + [(900, "no label", None), (901, None, 0)]
    labelled = spark.createDataFrame(rows, "key long, text string, label int")
    assert toxicity.Scorer(toxicity.train(labelled))([text(draw, True).encode()])[0] >= 0.3
    # Without both labels there is nothing to learn, and nothing is found toxic.
    nothing = toxicity.train(labelled.where("label = 0"))
    assert nothing is None and toxicity.train(labelled.limit(0)) is None
    assert [r.score for r in toxicity.score(labelled.selectExpr("key as doc_id", "text").limit(1), nothing).collect()] == [0.0]
