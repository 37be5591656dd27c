"""Raw CSV drops: parsing, validation, schema inference and the CSV reader.

Lines arrive as rows ``(file_name, line_no, line)``. Every step below is a
column expression evaluated inside the scan's projection: splitting on
commas under double-quote quoting (one ``regexp_extract_all``), unquoting,
validation by anchored regular expressions and typed casts. No Python runs
per line, a 20 KB junk line costs one linear regex pass, and no line ever
leaves its partition.

Reading rules: remove one leading byte-order mark and one trailing carriage
return; skip lines then empty and header lines. A data line is good when it
has exactly 11 fields, ``step`` is an integer, each money field is empty or a
plain decimal number, and both labels are exactly '0' or '1'; otherwise its
reason is the first failing check: 'field_count', 'bad_number', 'bad_label'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens import schema as S

# One field after its comma: an optional quoted run (doubled quotes inside), then text up to the next comma.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD_PATTERN = rf',((?:{QUOTED})?+[^,]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
LABEL_PATTERN = r"^[01]\z"

TEXT_FIELDS = ("type", "nameOrig", "nameDest")
LABEL_FIELDS = ("isFraud", "isFlaggedFraud")
N_FIELDS = len(S.CSV_COLUMNS)

FIELD_COUNT, BAD_NUMBER, BAD_LABEL = "field_count", "bad_number", "bad_label"


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), r"\r\z", "")


def split_fields(text: Column) -> Column:
    """The line's fields under CSV quoting, quotes removed (``array<string>``)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    parts = rf'(?s)^({QUOTED})(.*)\z'
    quoted = lambda f: F.regexp_extract(f, parts, 1)
    return F.transform(raw, lambda f: F.when(
        F.regexp_like(f, F.lit(parts)),
        F.concat(F.replace(F.substring(quoted(f), F.lit(2), F.length(quoted(f)) - 2), F.lit('""'), F.lit('"')),
                 F.regexp_extract(f, parts, 2)),
    ).otherwise(f))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line: ``file_name, line_no, text, fields, reason``.

    ``reason`` is NULL for a good line.
    """
    text = clean_line(F.col("line"))
    kept = lines.select("file_name", "line_no", text.alias("text")).where(
        (F.col("text") != "") & (F.col("text") != S.CSV_HEADER))
    with_fields = kept.withColumn("fields", split_fields(F.col("text")))
    f = F.col("fields")

    def field(name: str) -> Column:
        return f[S.CSV_COLUMNS.index(name)]

    step_ok = field("step").rlike(INTEGER_PATTERN) & field("step").try_cast("int").isNotNull()
    money_ok = F.lit(True)
    for name in S.MONEY_COLUMNS:
        money_ok = money_ok & ((field(name) == "") | field(name).rlike(DECIMAL_PATTERN))
    labels_ok = field("isFraud").rlike(LABEL_PATTERN) & field("isFlaggedFraud").rlike(LABEL_PATTERN)
    reason = (F.when(F.size(f) != N_FIELDS, F.lit(FIELD_COUNT))
              .when(~(step_ok & money_ok), F.lit(BAD_NUMBER))
              .when(~labels_ok, F.lit(BAD_LABEL)))
    return with_fields.withColumn("reason", reason)


def _typed(fields: Column) -> list[Column]:
    out = []
    for i, field_def in enumerate(S.CSV_SCHEMA.fields):
        v = fields[i]
        if isinstance(field_def.dataType, T.StringType):
            out.append(F.when(v != "", v).alias(field_def.name))
        else:
            out.append(F.when(v != "", v).try_cast(field_def.dataType).alias(field_def.name))
    return out


def good_of(parsed: DataFrame) -> DataFrame:
    """The typed rows of parsed lines: ``file_name, line_no`` and the eleven fields."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *_typed(F.col("fields")))


def bad_of(parsed: DataFrame) -> DataFrame:
    """The rejects of parsed lines: ``file_name, line_no, reason, line`` (the cleaned text, whole)."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", F.col("text").alias("line"))


def ingest(lines: DataFrame) -> DataFrame:
    """Good lines as typed rows: ``file_name, line_no`` and the eleven fields."""
    return good_of(parsed_lines(lines))


def bad_rows(lines: DataFrame) -> DataFrame:
    """Rejected lines: ``file_name, line_no, reason, line`` (the cleaned text, whole)."""
    return bad_of(parsed_lines(lines))


def infer_schema(lines: DataFrame) -> DataFrame:
    """Per header column: the narrowest type fitting every non-empty value.

    Only lines with exactly 11 fields count (good or bad). 'int' when every
    value is a 32-bit integer, 'bigint' for 64-bit integers, 'double' when
    every value is an integer, a plain decimal or 'NaN', else 'string' (also
    for a column with only empty values). All columns are nullable.
    """
    rows = parsed_lines(lines).where(F.size("fields") == N_FIELDS)
    aggs = []
    for i in range(N_FIELDS):
        v = F.col("fields")[i]
        present = v != ""
        is_int = v.rlike(INTEGER_PATTERN)
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & ~(is_int & v.try_cast("int").isNotNull())).alias(f"not_int{i}"),
            F.count_if(present & ~(is_int & v.try_cast("bigint").isNotNull())).alias(f"not_long{i}"),
            F.count_if(present & ~(is_int | v.rlike(DECIMAL_PATTERN) | (v == "NaN"))).alias(f"not_double{i}"),
        ]
    wide = rows.agg(*aggs)

    def kind(i: int) -> Column:
        return (F.when(F.col(f"n{i}") == 0, "string")
                .when(F.col(f"not_int{i}") == 0, "int")
                .when(F.col(f"not_long{i}") == 0, "bigint")
                .when(F.col(f"not_double{i}") == 0, "double")
                .otherwise("string"))

    cols = [F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("name"), kind(i).alias("data_type"),
                     F.lit(True).alias("nullable")) for i, name in enumerate(S.CSV_COLUMNS)]
    return wide.select(F.inline(F.array(*cols)))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = S.CSV_SCHEMA,
             header: bool = True) -> DataFrame:
    """Read CSV files with a header from a file or folder.

    With ``schema`` (the default: the eleven-column transaction schema) no
    inference pass runs and empty fields read as NULL; ``schema=None`` infers
    types with an extra pass over the data. Text keeps leading and trailing
    spaces.
    """
    reader = (spark.read.option("header", header).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("recursiveFileLookup", True))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def write_csv_files(rows: DataFrame, path: str, by: str = "file_name", order: str = "line_no") -> None:
    """Write typed rows as CSV with a header, one file per ``by`` value, in ``order``.

    Rows are hash-partitioned by ``by`` and sorted within partitions, so each
    value's rows are written by one task in order.
    """
    cols = [c for c in rows.columns if c not in (by, order)]
    (rows.repartition(by).sortWithinPartitions(by, order).select(by, *cols)
     .write.partitionBy(by).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .mode("errorifexists").csv(path))
