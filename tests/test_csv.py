"""Raw CSV drops: field splitting, the partition of lines, idempotent ingest."""

from __future__ import annotations

import csv
import tempfile

from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.plans import csv_jobs
from fraudlens.sources import csv as C
from fraudlens.sources import tables


def test_split_matches_python_csv(spark, odd):
    rows = C.parsed_lines(tables.txn_csv_lines(spark, odd)).select("text", "fields").collect()
    for r in rows:
        assert list(r.fields) == next(csv.reader([r.text])), r.text[:80]


def test_hand_made_lines(spark):
    # made-up lines for the test: a good line, quoted money, a bad label, a short line,
    # a trailing comma, a byte-order mark with a carriage return, the header and a blank line
    lines = [
        "1,TRANSFER,10.5,C1,20,9.5,C2,0,10.5,1,0",
        '2,PAYMENT,"1,234.50",C1,0,0,M9,0,0,0,0',
        "3,PAYMENT,1,C1,0,0,M9,0,0,yes,0",
        "4,PAYMENT",
        "5,PAYMENT,1,C1,0,0,M9,0,0,0,0,",
        "﻿6, CASH_IN,,\"C7\",1e3,,C8,0,0,0,1\r",
        S.CSV_HEADER,
        "",
    ]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no int, line string")
    good = {r.line_no: r for r in C.ingest(df).collect()}
    bad = {r.line_no: r.reason for r in C.bad_rows(df).collect()}
    assert sorted(good) == [1, 6]
    assert bad == {2: "bad_number", 3: "bad_label", 4: "field_count", 5: "field_count"}
    six = good[6]
    assert six.type == " CASH_IN" and six.amount is None and six.nameOrig == "C7" and six.oldbalanceOrg == 1000.0
    assert six.isFlaggedFraud == 1


def test_every_line_once(spark, sf001):
    lines = tables.txn_csv_lines(spark, sf001)
    cleaned = lines.select(C.clean_line(F.col("line")).alias("t"))
    skipped = cleaned.where((F.col("t") == "") | (F.col("t") == S.CSV_HEADER)).count()
    good = C.ingest(lines).count()
    bad = C.bad_rows(lines).count()
    assert good + bad + skipped == lines.count()


def test_ingest_rerun_writes_once(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    lines = tables.txn_csv_lines(spark, odd)
    first = csv_jobs.ingest_drops(spark, lines, out)[0].count()
    assert csv_jobs.ingest_drops(spark, lines, out)[0].count() == first == C.ingest(lines).count()


def test_ingest_replaces_files_one_by_one(spark):
    # made-up drops of one day; the second delivery of a.csv mends its bad line, the third is empty
    out = tempfile.mkdtemp(prefix="ingest-")
    good, bad = "1,TRANSFER,10.5,C1,20,9.5,C2,0,10.5,1,0", "1,TRANSFER,n/a,C1,20,9.5,C2,0,10.5,1,0"

    def drop(name, *text):
        rows = [(f"drop/2025-03-01/{name}", i + 1, line) for i, line in enumerate(text)]
        clean, rejected = csv_jobs.ingest_drops(
            spark, spark.createDataFrame(rows, "file_name string, line_no int, line string"), out)
        return clean.count(), rejected.count()

    assert drop("a.csv", good, bad) == (1, 1)
    assert drop("b.csv", good, good) == (3, 1)
    assert drop("a.csv", good, good) == (4, 0)
    assert drop("a.csv", S.CSV_HEADER) == (2, 0)


def test_odd_fields(spark):
    # made-up lines: an empty first field, two carriage returns, text after a closing quote
    lines = [",TRANSFER,1,C1,0,0,C2,0,0,0,0", "1,TRANSFER,1,C1,0,0,C2,0,0,0,0\r\r", '1,"PAY"MENT,1,C1,0,0,C2,0,0,0,0']
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)],
                               "file_name string, line_no int, line string")
    assert {r.line_no: r.reason for r in C.bad_rows(df).collect()} == {0: "bad_number", 1: "bad_label"}
    assert [r.type for r in C.ingest(df).collect()] == ["PAYMENT"]


def test_csv_round_trip(spark, odd):
    back = csv_jobs.csv_scan(spark, odd)
    ingested = C.ingest(tables.txn_csv_lines(spark, odd)).drop("file_name", "line_no")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, ingested.collect()), key=repr)
