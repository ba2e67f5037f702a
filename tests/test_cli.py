"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from barogram.cli import JOBS, main
from tests.tables import new_dir


def test_cli_writes_result(spark, sf0001):
    out = os.path.join(new_dir(), "counts")
    main(["topic_counts", sf0001, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"topic", "partition", "end_offset", "messages"}


def test_cli_knows_the_flagship():
    assert "yearly_means" in JOBS and "yearly_stats_to_table" in JOBS
