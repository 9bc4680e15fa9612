"""Streams equal their batch versions, across a stop, a replayed batch and a restart.

Input tables are split into several files landing in two waves. After the
first wave the last commit entry of the checkpoint is removed, as after a
crash between writing a batch and recording it, so the restart replays that
batch; idempotent writes must leave no copy behind.
"""

import math
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import diff
from tickspark.jobs.streams import LANDED_TO_HOURLY_STREAM_SQL
from tickspark.operators.resample import hourly_means, prepare_ticks
from tickspark.plans import replacement
from tickspark.plans.refresh import HourlyStore, merge_hourly, new_hourly_rows
from tickspark.schemas import HOURLY_MEANS, RAW_TICKS, VALIDATED_TICKS
from tickspark.sources.tables import read_hourly_prices, read_raw_ticks
from tickspark.streaming import jobs as streams


def split(src, dest, parts, redeliver_rows=0):
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        chunk = table.slice(lo, hi - lo)
        if i == parts - 1 and redeliver_rows:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, redeliver_rows)])
        pending = dest.rstrip("/") + "-pending"
        os.makedirs(pending, exist_ok=True)
        name = f"part-{i:03d}.parquet"
        pq.write_table(chunk, os.path.join(pending, name))
        paths.append((os.path.join(pending, name), os.path.join(dest, name)))
    return paths


def land(paths):
    """Move files into the watched folder whole, as a landing system does."""
    for pending, final in paths:
        os.rename(pending, final)


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def two_waves(start_stream, paths, checkpoint):
    land(paths[:2])
    start_stream().awaitTermination()
    drop_last_commit(checkpoint)
    land(paths[2:])
    start_stream().awaitTermination()


@pytest.fixture()
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_hourly_means_stream_restart(spark, workdir, tables):
    src = os.path.join(workdir, "ticks")
    paths = split(os.path.join(tables, "raw_ticks.parquet"), src, 4)
    out, ckpt = os.path.join(workdir, "means"), os.path.join(workdir, "ckpt")
    two_waves(lambda: streams.hourly_means_stream(spark, src, out, ckpt, max_files_per_trigger=1), paths, ckpt)
    got = {(r.exchange, r.symbol, r.order_date): r for r in spark.read.schema(HOURLY_MEANS).parquet(out).collect()}
    want = hourly_means(prepare_ticks(read_raw_ticks(spark, os.path.join(tables, "raw_ticks.parquet")))).collect()
    assert len(got) == len(want)
    for w in want:
        g = got[(w.exchange, w.symbol, w.order_date)]
        assert g.n_ticks == w.n_ticks
        for c in ("askprice", "bidprice", "lastprice"):
            assert (g[c] is None and w[c] is None) or math.isclose(g[c], w[c], rel_tol=1e-9)


def test_validation_stream_restart(spark, workdir, tables):
    src = os.path.join(workdir, "ticks")
    paths = split(os.path.join(tables, "raw_ticks.parquet"), src, 4)
    clean, quarantine = os.path.join(workdir, "clean"), os.path.join(workdir, "quarantine")
    ckpt = os.path.join(workdir, "ckpt")
    two_waves(lambda: streams.validation_stream(
        spark, src, clean, quarantine, ckpt, "2026-01-05 00:00:00", "2026-06-04 00:00:00",
        max_files_per_trigger=1), paths, ckpt)
    read = spark.read.schema(VALIDATED_TICKS)
    got = read.parquet(clean).unionByName(read.parquet(quarantine)).select(*VALIDATED_TICKS.fieldNames())
    raw = read_raw_ticks(spark, os.path.join(tables, "raw_ticks.parquet"))
    assert got.count() == raw.count()
    assert read.parquet(clean).where(F.col("reason").isNotNull()).count() == 0
    assert got.drop("reason").exceptAll(
        raw.select(*[F.nanvl(c, F.lit(None)).alias(c) if c.endswith("Price") else c
                     for c in RAW_TICKS.fieldNames()])).count() == 0


def test_latest_tick_stream_restart(spark, workdir, tables):
    src = os.path.join(workdir, "ticks")
    paths = split(os.path.join(tables, "raw_ticks.parquet"), src, 4)
    out, ckpt = os.path.join(workdir, "latest"), os.path.join(workdir, "ckpt")
    two_waves(lambda: streams.latest_tick_stream(spark, src, out, ckpt, max_files_per_trigger=1), paths, ckpt)
    got = {(r.exchange, r.symbol): (r.datetime, r.loaded_at) for r in spark.read.schema(RAW_TICKS).parquet(out).collect()}
    raw = read_raw_ticks(spark, os.path.join(tables, "raw_ticks.parquet")).where(F.col("datetime").isNotNull())
    want = raw.groupBy("exchange", "symbol").agg(F.max(F.struct("datetime", "loaded_at")).alias("m")).collect()
    assert got == {(r.exchange, r.symbol): (r.m.datetime, r.m.loaded_at) for r in want}


def test_hourly_refresh_stream_restart(spark, workdir, tables):
    src = os.path.join(workdir, "ticks")
    paths = split(os.path.join(tables, "raw_ticks.parquet"), src, 4)
    stored = read_hourly_prices(spark, os.path.join(tables, "hourly_prices.parquet"))
    store = HourlyStore(spark, os.path.join(workdir, "store"))
    store.start_from(stored)
    hours = os.path.join(workdir, "hours")
    ckpt = os.path.join(workdir, "ckpt")
    two_waves(lambda: streams.hourly_refresh_stream(spark, src, store.path, hours, ckpt, max_files_per_trigger=1),
              paths, ckpt)
    got = store.read()
    assert got.count() == got.select("exchange", "symbol", "order_date").distinct().count()
    ticks = prepare_ticks(read_raw_ticks(spark, os.path.join(tables, "raw_ticks.parquet")))
    final = new_hourly_rows(ticks, 10_000)
    cols = ["exchange", "symbol", "order_date"]
    joined = final.alias("w").join(got.alias("g"), cols, "left").collect()
    for r in joined:
        assert r["rkn"] is not None
    pairs = final.alias("w").join(got.alias("g"), cols).select(
        F.col("w.rkn").alias("wr"), F.col("g.rkn").alias("gr"),
        F.col("w.lastprice").alias("wl"), F.col("g.lastprice").alias("gl")).collect()
    for r in pairs:
        assert r.wr == r.gr
        assert (r.wl is None and r.gl is None) or math.isclose(r.wl, r.gl, rel_tol=1e-9)
    # Every stored hour and every final-grid hour is present.
    merged = merge_hourly(stored, final)
    assert merged.select(*cols).join(got.select(*cols), cols, "left_anti").count() == 0


def test_upsert_stopped_midway_is_completed(spark, workdir, monkeypatch):
    """Rows of series that the replayed batch lacks survive a stop between removal and replacement."""
    table = os.path.join(workdir, "latest")
    frame = lambda rows: spark.createDataFrame(rows, "exchange string, symbol string, price double")
    streams._upsert(table, frame([("x", "A", 1.0), ("x", "B", 2.0), ("y", "C", 3.0)]), ["exchange", "symbol"], ["exchange"])

    def stop(rows, path, *_):
        shutil.rmtree(os.path.join(path, "exchange=x"))
        raise InterruptedError

    batch = frame([("x", "A", 5.0)])
    with monkeypatch.context() as patched:
        patched.setattr(replacement, "_overwrite", stop)
        with pytest.raises(InterruptedError):
            streams._upsert(table, batch, ["exchange", "symbol"], ["exchange"])
    streams._upsert(table, batch, ["exchange", "symbol"], ["exchange"])
    got = {(r.exchange, r.symbol, r.price) for r in spark.read.parquet(table).collect()}
    assert got == {("x", "A", 5.0), ("x", "B", 2.0), ("y", "C", 3.0)}
