"""Token counts by byte-pair merging, without making token ids.

A word starts as one symbol for each of its bytes. The symbols are linked to
their neighbours, and a heap holds all adjacent pairs that the vocabulary merges,
lowest rank first. Each pair that is popped and still stands becomes one symbol,
and the pairs it forms with its neighbours join the heap. The word's number of
tokens is its number of first symbols less the merges.

The tokenizer file is one of the ``tokenizers`` library with a lower-casing
normaliser, words split at white space and a word-end mark on the last symbol.
Words are counted once and remembered while they stay in use.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.words import BYTE_LETTERS

#: A task forgets the words out of use once it remembers so many.
KNOWN_WORDS = 400_000
#: Characters that Python's ``split`` takes for white space and the tokenizer does not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


class WordCounter:
    """Numbers of tokens by one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {pair: (rank, "".join(pair)) for rank, pair in enumerate(pairs)}
        self.end = model["end_of_word_suffix"] or ""
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]))
        self.known: dict[str, int] = {}

    def merged_length(self, piece: str) -> int:
        """Symbols that are left of one piece after all merges."""
        symbols: list[str | None] = [BYTE_LETTERS[b] for b in piece.encode()]
        symbols[-1] += self.end
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = self.merges
        heap = [(*merges[pair], i) for i in range(n - 1) if (pair := (symbols[i], symbols[i + 1])) in merges]
        heapq.heapify(heap)
        left = n
        while heap:
            _, merged, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or symbols[i] + symbols[j] != merged or (symbols[i], symbols[j]) not in merges:
                continue  # one of the two has merged with another symbol since
            symbols[i], symbols[j] = merged, None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            left -= 1
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (pair := (symbols[a], symbols[b])) in merges:
                    heapq.heappush(heap, (*merges[pair], a))
        return left

    def _word(self, word: str) -> int:
        plain = unicodedata.normalize("NFC", word)
        lowered = "".join([c.lower() for c in plain])  # letter by letter: a final sigma is like any other
        return sum(self.merged_length(p) for p in self.pieces.findall(lowered))

    def count(self, text: str) -> int:
        """Tokens of ``text``; each special string in it is one."""
        parts = self.special.split(text)
        total = len(parts) - 1
        known = self.known
        for part in parts:
            words = re.split(r"[^\S\x1c-\x1f]+", part) if _NOT_SPACE.search(part) else part.split()
            for word in words:
                n = known.get(word)
                if n is None:
                    n = known[word] = self._word(word)
                total += n
        return total

    def forget(self) -> None:
        """Drop what is remembered once it is too much."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``; a null text counts as empty."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(tokenizer)
        for batch in batches:
            tokens = [counter.count(t) for t in batch.column("text").to_pylist()]
            counter.forget()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
