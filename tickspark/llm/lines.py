"""Line de-duplication against levelled runs of line hashes.

A run is a table of line hashes, sorted by hash, with the number of documents
that hold the line so far and the largest of their ids. Each batch of documents
is merge-joined with the runs before it and adds a run of its own, in which the
totals of its lines replace those of older runs. Once there are ``fan_in``
neighbouring runs of equal level, they are compacted into one of the next level:
newer runs stay whole, older ones keep what an anti-join with the newer ones leaves.
So a line is rewritten a logarithmic number of times however many batches come,
and runs kept in a folder let later documents meet the lines of earlier ones.

A line of a document goes if enough documents hold it and another one keeps it.
Only hashes and ids are shuffled to count lines. Texts move once, to meet the
list of the lines they lose.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.tables import Scratch, free_names
from tickspark.session import hadoop_path, path_exists, remove_made

_STRIPPED = b" \t\n\v\f\r"


def line_key(line: bytes, least: int) -> bytes | None:
    """128-bit hash of a line without white space at its ends and with ASCII letters
    in lower case; None if fewer than ``least`` code points are left."""
    key = line.strip(_STRIPPED).lower()
    if len(key) < least or len(key) < 4 * least and len(key.decode("utf-8", "replace")) < least:
        return None
    return xxhash.xxh3_128_digest(key)


def line_keys(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id`` and ``line`` (hash) for each distinct long line of a document."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = {k for line in text.split(b"\n") if (k := line_key(line, least))}
                ids += [doc_id] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "line"])

    rows = docs.where("text is not null and doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")
    )
    return rows.mapInArrow(split, "doc_id long, line binary")


class LineRuns:
    """Levelled runs of line hashes (``line``, ``n_docs``, ``last_doc``) in a shared folder.

    A run is named after the first and last batch it covers. Runs that were left
    unfinished, or that a compacted one covers, are not read. Only runs that this
    object wrote are removed; those of earlier calls stay after compaction.
    """

    SCHEMA = "line binary, n_docs long, last_doc long"

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 4) -> None:
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self._made: set[str] = set()
        names = []
        if path_exists(spark, folder):
            fs, path = hadoop_path(spark, folder)
            names = [s.getPath().getName() for s in fs.listStatus(path)]
        whole = [self._span(n) for n in names if n.startswith("run-") and path_exists(spark, f"{folder}/{n}/_SUCCESS")]
        covered = lambda run: any(o[0] <= run[0] and run[1] <= o[1] and o[:2] != run[:2] for o in whole)
        self.runs = sorted(run for run in whole if not covered(run))

    @staticmethod
    def _span(name: str) -> tuple[int, int, str]:
        _, first, last, _ = name.split("-")
        return int(first), int(last), name

    def _read(self, run: tuple[int, int, str]) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/{run[2]}")

    def _write(self, first: int, last: int, lines: DataFrame) -> tuple[int, int, str]:
        name = f"run-{first}-{last}-{uuid4().hex[:8]}"
        lines.select("line", "n_docs", "last_doc").sortWithinPartitions("line").write.parquet(f"{self.folder}/{name}")
        self._made.add(name)
        return first, last, name

    def add(self, keys: DataFrame) -> None:
        """Add the lines of a batch of documents (``doc_id``, ``line``) that no earlier batch holds."""
        once = keys.distinct()  # a document can have several rows
        new = once.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if self.runs:
            known = self.lines().toDF("line", "known_docs", "known_last")
            new = new.join(known.hint("merge"), "line", "left").select(
                "line", (F.col("n_docs") + F.coalesce("known_docs", F.lit(0))).alias("n_docs"), F.greatest("last_doc", "known_last").alias("last_doc")
            )
        batch = self.runs[-1][1] + 1 if self.runs else 0
        self.runs.append(self._write(batch, batch, new))
        self._compact()

    def _compact(self) -> None:
        last = self.runs[-self.fan_in :]
        if len(last) < self.fan_in or len({b - a for a, b, _ in last}) > 1:
            return
        merged = self._write(last[0][0], last[-1][1], self._newest(last))
        self.runs[-self.fan_in :] = [merged]
        for _, _, name in last:
            if name in self._made:
                remove_made(self.spark, f"{self.folder}/{name}")
        self._compact()

    def _newest(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        """Each line of the runs once, from the newest run that has it."""
        parts = []
        for place, run in enumerate(runs):
            newer = [self._read(r).select("line").hint("merge") for r in runs[place + 1 :]]
            parts.append(reduce(lambda old, new: old.join(new, "line", "left_anti"), newer, self._read(run)))
        return reduce(DataFrame.unionByName, parts)

    def lines(self) -> DataFrame:
        """All lines added so far, one row each, with their totals."""
        return self._newest(self.runs) if self.runs else self.spark.createDataFrame([], self.SCHEMA)


def drop_repeated_lines(
    docs: DataFrame, least_length: int = 40, least_docs: int = 5, batches: int = 4, fan_in: int = 4,
    runs_folder: str | None = None,
) -> DataFrame:
    """``docs`` with lines removed that many documents share; adds ``n_lines`` and ``n_dropped``.

    A line counts by its text without white space at the ends and without ASCII
    case. If it has ``least_length`` code points and stands in ``least_docs``
    documents, all its copies go except those in the largest doc_id that holds
    it. ``n_lines`` counts the lines of a text before that. A null or empty text
    is one empty line and becomes an empty text. Rows that repeat a doc_id are
    parts of one document; rows without one are neither counted nor changed.
    Columns of ``docs`` named ``n_lines`` or ``n_dropped`` are replaced.

    With ``runs_folder``, a folder that all executors share, the runs stay there,
    and the lines of documents from earlier calls with that folder and the same
    ``least_length`` count too. Documents of an earlier call must not come again:
    they would count twice.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    id_, lost_, new_ = free_names(docs, "lost_by", "lost_lines", "rewritten")
    keys = scratch.cut(
        line_keys(docs, least_length).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "keys"
    )
    runs = LineRuns(docs.sparkSession, runs_folder or f"{scratch.root}/runs", fan_in)
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch).select("doc_id", "line"))
    shared = runs.lines().where(F.col("n_docs") >= least_docs).select("line", "last_doc")
    lost = (
        keys.join(shared, "line").where("doc_id < last_doc")
        .groupBy(F.col("doc_id").alias(id_)).agg(F.collect_set("line").alias(lost_))
    )

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def rewritten(text: pa.Array, lost: pa.Array) -> pa.Array:
        out = []
        for t, gone in zip(text.to_pylist(), lost.to_pylist(), strict=True):
            lines = t.split(b"\n")
            gone = set(gone or ())
            kept = [x for x in lines if line_key(x, least_length) not in gone] if gone else lines
            out.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        texts, before, dropped = zip(*out, strict=True) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string(), safe=False), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"],
        )

    # The list of lost lines grows with the corpus, so it is never broadcast.
    joined = docs.join(scratch.cut(lost, "lost").hint("merge"), docs["doc_id"].cast("long") == F.col(id_), "left")
    new = joined.withColumn(new_, rewritten(F.coalesce(docs["text"], F.lit("")).cast("binary"), F.col(lost_)))
    return new.withColumns(
        {part: F.col(new_)[part] for part in ("text", "n_lines", "n_dropped")}
    ).drop(id_, lost_, new_)
