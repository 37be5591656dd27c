"""Streaming monitors survive a stop and restart with no row lost or counted twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from compare import assert_same, duck
from fraudlens.plans import streams
from fraudlens.streaming import monitors


def _split_feed(src_dir: str, parts: int) -> list[str]:
    """Cut the stored history, in arrival order, into ``parts`` parquet files."""
    table = pq.read_table(os.path.join(src_dir, "txn_log.parquet"))
    folder = tempfile.mkdtemp(prefix="feed-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _staged_source(paths: list[str], upto: int, folder: str) -> None:
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_fraud_monitor_restart(spark, odd):
    paths = _split_feed(odd, 4)
    source = tempfile.mkdtemp(prefix="source-")
    run = monitors.StreamRun(tempfile.mkdtemp(prefix="run-"))
    _staged_source(paths, 2, source)
    monitors.fraud_monitor(spark, source, run, max_files=1)
    _staged_source(paths, 4, source)
    result = monitors.fraud_monitor(spark, source, run, max_files=1)
    assert_same(result, duck(odd), streams.STREAM_FRAUD_MONITOR_SQL)


def test_flag_alerts_restart_emit_once(spark, odd):
    paths = _split_feed(odd, 3)
    source = tempfile.mkdtemp(prefix="source-")
    run = monitors.StreamRun(tempfile.mkdtemp(prefix="run-"))
    _staged_source(paths, 1, source)
    monitors.flag_alerts(spark, source, run, max_files=1)
    _staged_source(paths, 3, source)
    monitors.flag_alerts(spark, source, run, max_files=1)
    result = monitors.flag_alerts(spark, source, run, max_files=1)
    assert_same(result, duck(odd), streams.STREAM_FLAG_ALERTS_SQL)


def test_arrival_monitor_restart(spark, odd):
    paths = _split_feed(odd, 3)
    source = tempfile.mkdtemp(prefix="source-")
    run = monitors.StreamRun(tempfile.mkdtemp(prefix="run-"))
    _staged_source(paths, 2, source)
    monitors.arrival_monitor(spark, source, run, max_files=1)
    _staged_source(paths, 3, source)
    result = monitors.arrival_monitor(spark, source, run, max_files=1)
    assert_same(result, duck(odd), streams.STREAM_ARRIVAL_MONITOR_SQL)
