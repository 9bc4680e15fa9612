"""Corpus operators against plain Python, on small made-up texts with odd rows."""

import hashlib
import json
import os
import random
import re
import struct

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tickspark.llm import encoding, fingerprints, lines, near_copies, packing, quality, sharding, surrogates, token_counts
from tickspark.llm.words import BYTE_LEVEL_PATTERN, split_words

LINE = "A line of the footer that stands in very many documents."
WORDS = "alpha beta gamma delta épsilon ζήτα eta theta 四 iota kappa lambda mu nu xi 12 don't".split()


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


#: doc_id, text: nulls, empty and repeated rows, runs of white space, a long text, near copies.
ROWS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "a  b\n  c \n d "), (None, "no id"), (None, None),
    (6, sentence(6, 30_000)), (7, f"{LINE}\nx"), (8, f"x\n {LINE.upper()}\t"), (9, f"{LINE}\n{LINE}"), (10, f"{LINE}\n"), (11, LINE),
    (12, sentence(1, 400)), (13, sentence(1, 400)), (14, sentence(1, 400) + " end"), (15, "<|endoftext|> and <|endoftext|>x\x1c y"),
    (-16, sentence(2, 50)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", -1) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, shard int")


def texts():
    return sorted((i if i is not None else -99, t or "") for i, t in ROWS)


def of(row):
    return row["doc_id"] if row["doc_id"] is not None else -99


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert near_copies.near_copies(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    assert packing.pack(none, path).count() == 0
    assert fingerprints.edited_likeness(none).count() == 0
    assert sharding.shard_by_bytes(none, 4).count() == 0
    assert surrogates.replace_personal_data(none, "k").count() == 0
    assert encoding.encode(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).count() == 0


def test_columns_of_any_name_come_along(spark):
    """The operators add columns of their own while they work; none may touch those of the table."""
    names = ["lost_by", "lost_lines", "rewritten", "known_id", "known_of", "text_hash", "known", "found", "match", "line", "written",
             "row", "own", "part", "start", "row_key", "fingerprint", "component_id", "_first_id", "_id", "_hash", "score", "label", "key"]
    rows = [(i, f"{LINE}\nMail a{i}@b.example.org {sentence(i, 30)}") for i in range(8)] + [(8, None)]
    table = spark.createDataFrame(
        [(*r, *[f"{n}{r[0]}" for n in names]) for r in rows], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    weights = quality.train(spark.createDataFrame([], "key long, text string, label int"))
    for kept in (lines.drop_repeated_lines(table), surrogates.replace_personal_data(table, "k"), near_copies.keep_one_of_each(table),
                 sharding.shard_by_bytes(table, 2), quality.keep_good(table, weights)):
        assert set(table.columns) <= set(kept.columns)
        found = kept.collect()
        assert sorted(r["doc_id"] for r in found) == list(range(9))
        assert all(r[n] == f"{n}{r['doc_id']}" for r in found for n in names)


def test_quality_tells_shouting_from_prose(spark):
    """Held-out accuracy; the texts are made up for the test."""
    rows = [(i, sentence(i, 40).upper().replace(" ", "!! ") if i % 3 == 0 else sentence(i, 40), int(i % 3 != 0)) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "key long, text string, label int")
    weights = quality.train(table.where("key < 200 or key >= 900"))
    scored = quality.score(table.withColumnRenamed("key", "doc_id"), weights).collect()
    right = [(r["score"] >= 0.5) == bool(rows[r["doc_id"]][2]) for r in scored if 200 <= r["doc_id"] < 300]
    assert len(scored) == 302 and np.mean(right) > 0.95
    assert quality.keep_good(table, weights).columns == table.columns


def test_quality_without_labels(spark, docs):
    weights = quality.train(spark.createDataFrame([], "key long, text string, label int"))
    assert {r["score"] for r in quality.score(docs, weights).collect()} == {0.5}


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - 2**64 if value >= 2**63 else value


def test_near_copies(docs):
    found = near_copies.near_copies(docs).collect()
    assert sorted((of(r), r["fingerprint"]) for r in found) == [(i, simhash(t)) for i, t in texts()]
    groups = {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None}
    marks = {r["doc_id"]: r["fingerprint"] for r in found if r["doc_id"] is not None}
    reached = {i: i for i in marks}
    for _ in marks:  # spread the smallest id along all links
        reached = {i: min(reached[j] for j in marks if ((marks[i] ^ marks[j]) & (2**64 - 1)).bit_count() <= 2) for i in marks}
    assert groups == reached and groups[13] == 12
    kept = [r["doc_id"] for r in near_copies.keep_one_of_each(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(set(reached.values())) and kept.count(None) == 2


def test_different_texts_of_one_id_are_no_near_copies(spark):
    rows = [(4, sentence(1, 400)), (4, sentence(2, 400)), (4, sentence(2, 400)), (5, sentence(1, 400)), (6, sentence(3, 400))]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted({rows[0], rows[1], rows[4]})


def test_all_fingerprints_within_two_bits_are_linked(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(63) for _ in range(60)]
    values += [v ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for v in values]
    values = sorted({v - 2**62 for v in values})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    near = lambda most: {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= most}
    assert {tuple(r) for r in near_copies.linked_fingerprints(table, 2).collect()} == near(2)
    assert {tuple(r) for r in fingerprints.within(table, 3).collect()} == near(3)


def test_pairs_that_share_too_few_bytes_are_dropped_by_their_tally(spark):
    """Two bits can change two bytes at most, so six of eight are sure to be equal."""
    values = [0x0101010101010101, 0x0101010101010202, 0x0101010101030303]
    met = {(r["f"], r["g"]): r["tally"] for r in near_copies.met_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    assert met == {(values[0], values[1]): 6, (values[0], values[2]): 5, (values[1], values[2]): 5}
    assert near_copies.linked_fingerprints(spark.createDataFrame([(0x01,), (0x03,), (0x010101,)], "fingerprint long"), 2).count() == 2


def test_posting_lists_are_not_broadcast(spark):
    """They are many times larger than the fingerprints, which Spark takes for their size."""
    table = spark.range(100).withColumnRenamed("id", "fingerprint")
    plan = near_copies.linked_fingerprints(table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_shared_lines_stay_in_the_last_document_only(docs):
    kept = lines.drop_repeated_lines(docs, batches=5, fan_in=2)
    assert set(docs.columns) | {"n_lines", "n_dropped"} == set(kept.columns)
    new = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in kept.collect()}
    assert [new[i] for i in (7, 8, 9, 10, 11)] == [("x", 2, 1), ("x", 2, 1), ("", 2, 2), ("", 2, 1), (LINE, 1, 0)]
    assert new[1] == ("", 1, 0) and new[5] == ("a  b\n  c \n d ", 3, 0)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coding = tiktoken.Encoding("test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=encoding.read_ranks(path), special_tokens={})
    found = sorted((of(r), bytes(r["decoded"]).decode(), list(struct.unpack(f"<{len(r['ids']) // 4}I", r["ids"]))) for r in encoding.encode(docs, path).collect())
    assert found == [(i, t, coding.encode_ordinary(t)) for i, t in texts()]


def test_words_are_cut_where_the_pattern_cuts():
    """Random white space, code and control characters, encoded by words and whole."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coding = tiktoken.Encoding("test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=encoding.read_ranks(path), special_tokens={})
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices([" ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\u3000", "a", "I'll", "7", "é", "}", "'s"], k=rng.randrange(12)))
        words = split_words(text)
        assert "".join(words) == text and [i for w in words for i in coding.encode_ordinary(w)] == coding.encode_ordinary(text), ascii(text)
    assert split_words("if a:\n    return  b\n") == ["if", " a:", "\n   ", " return", " ", " b", "\n"]


def test_word_rows_grow_with_the_corpus(spark):
    """Four times the blocks and groups give about four times the rows, not sixteen: no row is written for a group without words."""
    table = spark.createDataFrame([(i, sentence(i, 300)) for i in range(400)], "doc_id long, text string")
    few, many = (encoding.distinct_words(encoding.in_blocks(t, n), 10 * n).count() for t, n in ((table.where("doc_id < 100"), 20), (table, 80)))
    assert 3 * few < many < 5 * few


def test_forgotten_words_are_encoded_again(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    monkeypatch.setattr(encoding, "KNOWN_BYTES", 500)
    assert sorted((of(r), bytes(r["decoded"]).decode()) for r in encoding.encode(docs, path).collect()) == texts()


def test_packing_keeps_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(docs.where("doc_id > 4"), path, capacity=64).collect()
    for i, text in texts():
        if i > 4:
            own = sorted((r["start"], bytes(r["ids"])) for r in pieces if r["doc_id"] == i)
            ids = library.encode(text, add_special_tokens=False).ids + [0]
            assert b"".join(p for _, p in own) == struct.pack(f"<{len(ids)}I", *ids)
            assert [s for s, _ in own] == [sum(len(p) // 4 for _, p in own[:k]) for k in range(len(own))]
    for sequence in {r["sequence_id"] for r in pieces}:
        own = sorted((r["offset"], len(r["ids"]) // 4) for r in pieces if r["sequence_id"] == sequence)
        total = sum(n for _, n in own)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert total <= 64 and total & (total - 1) == 0
    with pytest.raises(ValueError):
        packing.pack(docs, path, capacity=100)


def test_edited_texts(docs):
    found = fingerprints.edited_likeness(docs).collect()
    assert len(found) == len(ROWS)
    by_id = {r["doc_id"]: r for r in found}
    text = sentence(1, 400)
    n = len(text) // 3
    edited = text[: len(text) - n] + text[:n]  # 12 follows 13 and has the same text
    assert by_id[13]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[12]["fingerprint"] == by_id[13]["fingerprint"] and by_id[13]["near_next"] == 1.0
    assert by_id[1]["fingerprint"] == by_id[2]["fingerprint"] == by_id[3]["fingerprint"] == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i % 900} " * (1 + i % 7)) for i in range(2_000)] + [(i, "hot " * 9) for i in range(2_000, 3_000)]
    table = spark.createDataFrame([*rows, (None, None), (5, None)], "doc_id long, text string")
    placed = sharding.shard_by_bytes(table, shards=5, overhead=16).collect()
    sizes = np.zeros(5)
    for r in placed:
        assert r["size"] == len((r["text"] or "").encode()) + 16
        sizes[r["shard"]] += r["size"]
    assert len(placed) == 3_002 and sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()
    for shard in range(5):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    split = {t for t in {r["text"] for r in placed} if len({r["shard"] for r in placed if r["text"] == t}) > 1}
    assert split <= {"hot " * 9}


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = sorted((of(r), r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, path).collect())
    assert found == sorted((i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts())
    counter = token_counts.WordCounter(path)
    for text in ["ΣΑΣ ΟΔΟΣ.", "İ é é ́x", "aaaaaaaaaaaaaaaa!!!!!!???", "½ ﬁ Ǆ ẞ 😀😀", "a　b\xa0c\x85d"]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), json.dumps(text)


def test_surrogates(spark):
    """All personal data here is made up for the test."""
    rows = [
        (1, "Write to Ann.1@Mail.example.org or ann.1@mail.example.org, call +1 (017) 555-7713."),
        (2, "ANN.1@MAIL.EXAMPLE.ORG and +1 017-555-7713; Mrs Anna Berg met Mr Berg."),
        (3, "Card 4111 1111 1111 1111, again 4111111111111111, at 10.1.2.3, версия 1.2.3, г-жа Анна Петрова."),
        (4, "Version 3.0 of 2024-01-02 has 123456 rows, 50% more, not 1.2.3.4.5."), (4, None), (None, "x@y.example.org"), (5, ""),
    ]
    table = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, written string")
    result = surrogates.replace_personal_data(table, "key")
    new = {r["doc_id"]: r["text"] for r in result.collect() if r["text"] is not None}
    mail = re.findall(r"\S+@[\w.]+\w", new[1])
    assert mail[0] == mail[1] and "ann" not in mail[0].lower() and new[2].startswith(mail[0].upper())
    assert re.sub(r"\D", "", new[1].split("call ")[1]) == re.sub(r"\D", "", new[2].split(";")[0].split(" and ")[1])
    names = re.search(r"Mrs (\w+na) (\w+) met Mr (\w+)\.", new[2])
    assert names and names[2] == names[3] and "Berg" not in new[2]
    cards = re.search(r"Card (\d{4} \d{4} \d{4} \d{4}), again (\d{16}), at 2[45]\d\.", new[3])
    digits = [int(d) for d in reversed(cards[2])]
    assert cards[1].replace(" ", "") == cards[2] and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.search(r"г-жа [А-Я][а-я]+на [А-Я][а-я]+\.", new[3]) and "версия 1.2.3" in new[3]
    assert new[4] == rows[3][1] and result.count() == len(rows)


def test_surrogates_of_numbers(spark):
    """All numbers here are made up for the test or published as examples."""
    values = {
        "123-45-6789": r"9\d\d-[0-4]\d-\d{4}", "DE89370400440532013000": r"DE\d\d0000\d{14}", "DE89 3704 0044 0532 0130 00": r"DE\d\d 0000( \d{4}){3} \d\d",
        "GB82 WEST 1234 5698 7654 32": r"GB\d\d XXXX( \d{4}){3} \d\d", "AT61 1904 3002 3457 3201": r"AT\d\d 0000( \d{4}){3}",
        "3782 822463 10005": r"0\d{3} \d{6} \d{5}", "555 123 4567": r"[01]\d\d \d{3} \d{4}", "2a02:8071:0:0:0:0:0:1f": "2001:db8(:[0-9a-f]{4}){6}",
        "2A02:8071::1F": "2001:db8(:[0-9a-f]{4}){6}", "fe80::": "2001:db8(:[0-9a-f]{4}){6}",
    }
    plain = ["std::list, a::b, 12:30:45", "2024-01-02 100 200 3000", "AB12 CDEF GHIJ", "1,234 567 8901 and 3.123-45-6789"]
    rows = [*enumerate(f"It is {v} EUR." for v in values), *enumerate(plain, 100)]
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    new = {v: found[i].removeprefix("It is ").removesuffix(" EUR.") for i, v in enumerate(values)}
    assert {v: n for v, n in new.items() if n == v or not re.fullmatch(values[v], n)} == {}
    assert [found[i] for i in range(100, 104)] == plain
    for value in list(values)[1:5]:
        account = new[value].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert new["DE89370400440532013000"] == new["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert new["2a02:8071:0:0:0:0:0:1f"] == new["2A02:8071::1F"] != new["fe80::"]


def test_names_are_replaced_wherever_the_document_says_them(spark):
    """All people here are made up for the test."""
    rows = [
        (1, "Mrs Anna Berg came. Later Berg left; Anna Berg wrote. BERG'S hat, Bergen."),
        (2, "Mrs Anna-Lena Berg, Mr JOHN SMITH, Dr. Anna Berg and Frau Dr. O’Neill; John Smith met O'Neill and Lena."),
        (3, "Anna Berg is not known here, nor is 12 Ocean Dr. The house is."),
        (4, "Mr J. R. van der Velde wrote to o'velde@mail.example.org; Velde called 017-555-7713."),
    ]
    result = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    new = {r["doc_id"]: r["text"] for r in result}
    first = re.fullmatch(r"Mrs (\w+na) (\w+sten) came\. Later (\w+) left; (\w+ \w+) wrote\. (\w+)'S hat, Bergen\.", new[1])
    anna, berg = first[1], first[2]
    assert first[3] == berg and first[4] == f"{anna} {berg}" and first[5] == berg.upper()
    second = re.fullmatch(r"Mrs (\w+)-(\w+) (\w+), Mr (\w+) (\w+), Dr\. (\w+ \w+) and Frau Dr\. (\w+); (\w+ \w+) met (\w+) and (\w+)\.", new[2])
    assert (second[1], second[3], second[6]) == (anna, berg, f"{anna} {berg}")
    assert second[8].upper() == f"{second[4]} {second[5]}" and second[7] == second[9] and second[2] == second[10]
    assert not re.search("lena|john|smith|neill", new[2], re.I)
    assert new[3] == rows[2][1]
    assert re.fullmatch(r"Mr J\. R\. van der (\w+) wrote to \S+@\S+\.example\.com; \1 called [\d-]+\.", new[4])
    assert {r["doc_id"]: r["n_replaced"] for r in result} == {1: 6, 2: 12, 3: 0, 4: 4}


def test_surrogates_of_different_values_differ(spark, workdir):
    from tickspark.llm.tables import Scratch

    values = spark.range(3_000).selectExpr("'surname' as kind", "concat('Name', id) as value")
    given = surrogates.assign(values, "key", Scratch(spark, "test")).collect()
    assert len({r["surrogate"] for r in given}) == len({r["value"] for r in given}) == 3_000
