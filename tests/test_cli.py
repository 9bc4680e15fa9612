"""The command-line runner finds every job and writes a result."""

import os

from tickspark.__main__ import main


def test_run_writes_parquet(spark, data_dir, workdir):
    out = os.path.join(workdir, "out")
    assert main(["run", "series_time_bounds", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
