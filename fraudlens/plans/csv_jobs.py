"""Jobs over the raw CSV drops: ingest with quarantine, bad-line report,
schema inference and a CSV write-and-read round trip.

Ingest parses every line once and writes the parsed lines, good and rejected,
to one table with a partition per source file. Ingesting a file again replaces
its partition as a whole: no other file is touched, and a line that was mended
leaves the quarantine in the same step in which it joins the clean rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.sources import csv as C
from fraudlens.sources import tables
from fraudlens.storage import run_dir

PARSED_SCHEMA = "line_no int, text string, fields array<string>, reason string, file_name string"


def ingest_drops(spark: SparkSession, lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the parsed lines to ``<output_dir>/lines``; return the clean rows and the quarantine read from it.

    Both cover every file ingested into ``output_dir`` so far. The explicit
    eleven-column schema types every field; nothing is inferred.
    """
    # a row without a line number stands for each file, so that a file without data lines replaces its old content too
    files = lines.select("file_name").distinct().selectExpr(
        "file_name", "CAST(NULL AS INT) AS line_no", "CAST(NULL AS STRING) AS text",
        "CAST(NULL AS ARRAY<STRING>) AS fields", "CAST(NULL AS STRING) AS reason")
    path = f"{output_dir}/lines"
    (C.parsed_lines(lines).withColumn("line_no", F.col("line_no").cast("int")).unionByName(files)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path))
    parsed = spark.read.schema(PARSED_SCHEMA).parquet(path).where("line_no IS NOT NULL")
    return C.good_of(parsed), C.bad_of(parsed)


def csv_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed good lines of the CSV drops, read back from the written table."""
    folder = output_dir or run_dir(spark, "csv_ingest")
    return ingest_drops(spark, tables.txn_csv_lines(spark, data_dir), folder)[0]


def csv_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected CSV data line with the first check it fails."""
    return C.bad_rows(tables.txn_csv_lines(spark, data_dir))


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest type per header column over all 11-field lines of the drops."""
    return C.infer_schema(tables.txn_csv_lines(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each drop's accepted lines as a CSV file with a header, read the folder back.

    The read uses the explicit eleven-column schema; values round-trip exactly.
    """
    folder = output_dir or run_dir(spark, "csv_scan")
    accepted = C.ingest(tables.txn_csv_lines(spark, data_dir))
    C.write_csv_files(accepted, f"{folder}/csv")
    return C.csv_scan(spark, f"{folder}/csv", S.CSV_SCHEMA)
