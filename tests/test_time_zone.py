"""Results that must not depend on the session's time zone, and late files of a stream."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest

from fraudlens.plans import profiling, streams
from fraudlens.sources import tables
from fraudlens.streaming import monitors


@pytest.mark.parametrize("job", [profiling.late_arrival_profile, streams.stream_arrival_monitor])
def test_same_rows_in_any_zone(spark, sf0001, job):
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(map(tuple, job(spark, sf0001).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]


def test_old_file_after_restart_is_read(spark, sf0001):
    source, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="monitor-")
    run = monitors.StreamRun(out)
    log = tables.txn_log(spark, sf0001)
    for part, age in ((0, 0), (1, 30)):
        staged = tempfile.mkdtemp(prefix="part-")
        log.where(f"txn_id % 2 = {part}").coalesce(1).write.mode("overwrite").parquet(staged)
        name = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        to = shutil.copy(f"{staged}/{name}", f"{source}/{part}.parquet")
        os.utime(to, (time.time() - age * 86400,) * 2)
        counts = monitors.type_label_counts(spark, source, run)
    assert sum(r["n"] for r in counts.collect()) == log.select("txn_id").distinct().count()
