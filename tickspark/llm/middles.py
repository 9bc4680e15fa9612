"""Fill-in-the-middle: texts cut into prefix, middle and suffix, and put in another order.

A model that learns from such texts can fill a gap between two given parts. The
two cuts lie after a number of units (characters, words or lines) that follows
from the document's id, so a run that is repeated cuts alike.

Finding the n-th character of a UTF-8 text needs a count, since characters take
one to four bytes. For each chunk of texts a wavelet matrix is built over the
class of every byte: whether a line, a word, another character or nothing begins
there. It tells how often a class occurs before any place in a fixed number of
steps. The counts of all classes that begin a unit add up to the units before
that place, and bisection on them finds both cuts of all texts of the chunk at
once. No text is decoded or walked through.

A text that is null counts as empty. Texts that are empty or hold one of the
marks stay plain, as does a share of the others. Repeated rows with the same id
are cut alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: What begins at a byte. Whatever begins a line begins a word, and so on.
INSIDE, CHARACTER, WORD, LINE = range(4)
#: Classes that begin a unit.
UNITS = {"character": (CHARACTER, WORD, LINE), "word": (WORD, LINE), "line": (LINE,)}

#: Texts are indexed in chunks of about so many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 4_000_000


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)


class WaveletMatrix:
    """Occurrences of any symbol (0 to 2**levels - 1) before any place of a sequence."""

    def __init__(self, symbols: np.ndarray, levels: int = 2):
        self.levels = []
        for level in reversed(range(levels)):
            ones = (symbols >> level & 1).astype(bool)
            self.levels.append((Bits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        first, end = np.zeros_like(at), at
        for level, (bits, zeros) in enumerate(self.levels):
            if symbol >> (len(self.levels) - 1 - level) & 1:
                first, end = zeros + bits.ones(first), zeros + bits.ones(end)
            else:
                first, end = first - bits.ones(first), end - bits.ones(end)
        return end - first


def _classes(joined: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What begins at each byte of texts that begin at ``starts``."""
    before = np.r_[np.uint8(10), joined[:-1]]
    kind = np.where((joined & 0xC0) != 0x80, CHARACTER, INSIDE).astype(np.uint8)
    space, after_space = np.isin(joined, (9, 10, 11, 12, 13, 32)), np.isin(before, (9, 10, 11, 12, 13, 32))
    kind[after_space & ~space & (kind == CHARACTER)] = WORD
    kind[before == 10] = LINE
    kind[starts[starts < len(joined)]] = LINE
    return kind


def find_cuts(texts: list[bytes], draws: np.ndarray, unit: str = "character") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and after how many units and bytes its two cuts lie.

    ``draws`` holds two numbers for each text; a cut lies after the remainder of
    a draw by the number of units plus one.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    joined = np.frombuffer(b"".join(texts), np.uint8)
    index = WaveletMatrix(_classes(joined, starts[sizes > 0]))

    def units_before(at):
        return sum(index.rank(symbol, at) for symbol in UNITS[unit])

    base = units_before(starts)
    units = units_before(ends) - base
    cuts = np.sort(draws % (units + 1)[:, None], axis=1)
    low, high = np.repeat(starts[:, None], 2, axis=1), np.repeat(ends[:, None], 2, axis=1)
    wanted = base[:, None] + cuts + 1  # a cut lies where the unit after it begins, or at the text's end
    while (low < high).any():
        half = (low + high) // 2
        reached = (low < high) & (units_before(np.minimum(half + 1, len(joined))) >= wanted)
        low = np.where(reached | (low == high), low, half + 1)
        high = np.where(reached, half, high)
    return units, cuts, low - starts[:, None]


def _cut_batch(texts: list[bytes], draws: np.ndarray, unit: str) -> pa.Array:
    found, first, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i + 1 == len(texts):
            found.append(find_cuts(texts[first : i + 1], draws[first : i + 1], unit))
            first, size = i + 1, 0
    if not found:
        return pa.array([], _CUTS)
    units, cuts, at = (np.concatenate(x) for x in zip(*found, strict=True))
    columns = [units, cuts[:, 0], cuts[:, 1], at[:, 0], at[:, 1]]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], fields=list(_CUTS))


_CUTS = pa.struct([(n, pa.int64()) for n in ("units", "first", "second", "first_byte", "second_byte")])


def rearrange(docs: DataFrame, unit: str = "character", seed: str = "1", plain_percent: int = 10,
              suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id`` of every row of ``docs`` (doc_id, text) and its text in the new order.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first, for the
    given share of texts that are cut) or ``plain``. ``units`` is the length of
    the text, ``prefix_units`` and ``middle_units`` those of its parts (null if
    plain), and ``output`` the new text.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {tuple(UNITS)}, not {unit!r}")

    @F.arrow_udf("units long, first long, second long, first_byte long, second_byte long")
    def cut(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        draws = np.stack([one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)], axis=1).astype(np.int64)
        return _cut_batch(text.to_pylist(), draws.reshape(-1, 2), unit)

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(docs["text"], F.lit(""))
    plain = (text == "") | (draw[2] % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= text.contains(mark)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.cast("binary").alias("text"), form.alias("form"),
                       cut(text.cast("binary"), draw[0], draw[1]).alias("cut"))
    a, b = F.col("cut.first_byte").cast("int"), F.col("cut.second_byte").cast("int")
    body = F.col("text")
    prefix, middle, suffix = (part.cast("string") for part in (
        F.substring(body, F.lit(1), a), F.substring(body, a + 1, b - a), F.substring(body, b + 1, F.octet_length(body))))
    output = (F.when(F.col("form") == "plain", body.cast("string"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    is_cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", F.col("cut.units").alias("units"), "form", F.when(is_cut, F.col("cut.first")).alias("prefix_units"),
        F.when(is_cut, F.col("cut.second") - F.col("cut.first")).alias("middle_units"), output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text, from a text of :func:`rearrange` and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
