"""Silence alerts against a plain Python version, for any split into micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict

import pandas as pd
import pytest

from barogram.plans import streams
from barogram.schemas import TOPIC_RECORD
from barogram.sources.topic import topic_stream
from barogram.streaming.runner import AVAILABLE_NOW, run_to_end
from barogram.streaming.silence import read_alerts, read_silences, silence_stream
from tests.python_parse import decode, jtrim
from tests.tables import T0, new_dir

DAY = dt.timedelta(days=1)
MEASURE = re.compile(r"NA|[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)")


def expected(records):
    """``records``: (value, time). Every pair of neighbouring times of a location."""
    times, present = defaultdict(set), max(t for _, t in records)
    for value, time in records:
        fields = [jtrim(f) for f in (decode(value) or "").split(",")]
        if len(fields) >= 5 and fields[1] and all(MEASURE.fullmatch(m) for m in fields[2:5]):
            times[fields[1]].add(time)
    found = set()
    for location, seen in times.items():
        ordered = sorted(seen)
        for a, b in zip(ordered, [*ordered[1:], None]):
            if (b or present) - a > DAY:
                found.add((location, a, a + DAY, b))
    return found


def rows(df):
    return {(r.location, r.last_seen, r.alert_at, r.resumed_at) for r in df.collect()}


def test_silences_of_the_topic(spark, scale_dir):
    topic = pd.read_parquet(f"{scale_dir}/weather_topic.parquet")
    topic = topic[topic.topic == "wx.obs.daily"]
    want = expected([(r.value, r.timestamp.to_pydatetime()) for r in topic.itertuples()])
    assert rows(streams.station_silence_alerts(spark, scale_dir)) == want and want


@pytest.mark.parametrize("files", [1, 3, 7])
def test_batches_restarts_and_late_records(spark, files):
    # Made-up records; some arrive long after their time and end a silence that was reported.
    rng = random.Random(8)
    records = []
    for i in range(120):
        time = T0 + dt.timedelta(hours=i * 2 - (60 if rng.random() < 0.15 else 0))
        line = rng.choice(["2020-01-01,A,1,2,3", "2020-01-01,B,NA,2,3", "2020-01-01,C,1,2,NA", "2020-01-01,C,x,2,3", "2020-01-01, ,1,2,3", "D,D,1,2", ",E,1,2,3,"] if rng.random() < 0.4 else ["x", "2020-01-01,A,1,2,3"])
        records.append((None, bytearray(line.encode()), "wx.obs.daily", 0, i, time, 0))
    folder, table, checkpoint = new_dir(), os.path.join(new_dir(), "t"), new_dir()
    raised = []
    for at in range(files):
        part = records[at * len(records) // files : (at + 1) * len(records) // files]
        spark.createDataFrame(part + part[:3], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)
        # Started anew for each file, from the same checkpoint.
        run_to_end(silence_stream(topic_stream(spark, folder), table, checkpoint, AVAILABLE_NOW))
        raised = [(r.location, r.last_seen) for r in read_alerts(spark, table).collect()]
        assert len(raised) == len(set(raised))
        seen = [(bytes(r[1]), r[5]) for r in records[: (at + 1) * len(records) // files]]
        assert rows(read_silences(spark, table)) == expected(seen)
    assert {(location, last) for location, last, _, _ in expected([(bytes(r[1]), r[5]) for r in records])} <= set(raised)
