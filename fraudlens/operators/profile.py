"""Profiling aggregates over a transaction table.

Each profile is one aggregate: Spark computes partial results map-side and
shuffles only per-group partials, so a hot group (a type holding a third of
all rows) costs no more than any other. Per-column profiles aggregate every
column in a single pass and then unpivot the one wide row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators.projection import filter_positive, is_missing

_FLOAT_TYPES = ("double", "float")
_NUMERIC_TYPES = ("double", "float", "int", "bigint", "smallint", "tinyint")


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def has_missing(df: DataFrame) -> DataFrame:
    """One row: ``any_missing``, true when any cell is NULL or a NaN float."""
    any_cell = F.lit(False)
    for c in df.columns:
        any_cell = any_cell | is_missing(df, c)
    return df.agg(F.coalesce(F.bool_or(any_cell), F.lit(False)).alias("any_missing"))


def non_null_counts(df: DataFrame) -> DataFrame:
    """Per column in table order: ``position, column, non_missing``.

    A cell is missing when NULL or, for floating-point columns, NaN.
    """
    wide = df.agg(*[F.count_if(~is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.col(f"c{i}").alias("non_missing"))
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def column_quality_profile(df: DataFrame) -> DataFrame:
    """Per column: ``column, rows, nulls, nans, zeros``.

    ``nans`` counts NaN floats (0 for other types); ``zeros`` counts numeric
    cells equal to 0 (-0.0 included) and is NULL for text and timestamps.
    """
    dtypes = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"nulls{i}"))
        aggs.append(F.count_if(F.isnan(col)).alias(f"nans{i}") if dtypes[c] in _FLOAT_TYPES
                    else F.lit(0).cast("bigint").alias(f"nans{i}"))
        aggs.append(F.count_if(col == 0).alias(f"zeros{i}") if dtypes[c] in _NUMERIC_TYPES
                    else F.lit(None).cast("bigint").alias(f"zeros{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.col("rows"), F.col(f"nulls{i}").alias("nulls"),
                 F.col(f"nans{i}").alias("nans"), F.col(f"zeros{i}").alias("zeros"))
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def category_counts(df: DataFrame, col: str = S.TYPE) -> DataFrame:
    """Rows per value of ``col``, compared exactly; NULL is its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def label_category_counts(df: DataFrame, label: str = S.LABEL, col: str = S.TYPE) -> DataFrame:
    """Rows per (label, category) pair present."""
    return df.groupBy(label, col).agg(F.count(F.lit(1)).alias("n"))


def positive_category_counts(df: DataFrame, label: str = S.LABEL, col: str = S.TYPE) -> DataFrame:
    """Rows per category among rows with label 1."""
    return label_category_counts(filter_positive(df, label), label, col)


def positive_rate(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """One row: ``fraud`` (label 1 rows), ``total`` and ``rate`` (NULL when empty)."""
    return df.agg(
        F.count_if(F.col(label) == 1).alias("fraud"),
        F.count(F.lit(1)).alias("total"),
    ).select("fraud", "total", F.try_divide(F.col("fraud"), F.col("total")).alias("rate"))


def class_distribution(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Rows per label value present."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = (S.INGEST_TS, S.KEY)) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered ``rn`` from 1.

    ``orderBy().limit()`` is planned as a distributed top-k: each task keeps
    its best ``n`` rows and only those reach the final merge.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).alias("rn"), *df.columns)


def value_counts(df: DataFrame, col: str = S.TYPE) -> DataFrame:
    """Non-null values with their count and ``rank`` (1 = most frequent).

    Ties in count are ranked by value ascending (code point order). The
    window runs over the small per-value aggregate, never over raw rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc())
    return counts.select(F.row_number().over(w).alias("rank"), col, "n")


def fraud_type_ranking(df: DataFrame, label: str = S.LABEL, col: str = S.TYPE) -> DataFrame:
    """Categories ranked by positive count, with each one's share of all positives.

    The share's denominator includes positives whose category is NULL; the
    NULL category itself is not ranked.
    """
    counts = filter_positive(df, label).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    shares = counts.select(col, "n", F.try_divide(F.col("n"), total).alias("share"))
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc())
    return shares.where(F.col(col).isNotNull()).select(
        F.row_number().over(w).alias("rank"), col, "n", "share")


LATENESS_BANDS = ["in_hour", "within_day", "within_3_days", "later"]


def step_end(step: str = S.STEP, origin: str = S.STEP_ORIGIN):
    """End of the step's hour: ``origin + step hours`` (timestamp without zone)."""
    return F.expr(f"timestampadd(HOUR, {step}, TIMESTAMP_NTZ '{origin}')")


def lateness_seconds(step: str = S.STEP, ingest_ts: str = S.INGEST_TS):
    """Seconds from the end of the step's hour to the ingest time, in any session time zone."""
    late = f"({ingest_ts} - (TIMESTAMP_NTZ '{S.STEP_ORIGIN}' + make_dt_interval(0, {step})))"
    return F.expr(f"extract(DAY FROM {late}) * 86400D + extract(HOUR FROM {late}) * 3600 "
                  f"+ extract(MINUTE FROM {late}) * 60 + extract(SECOND FROM {late})")


def late_arrival_profile(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Rows and positives per lateness band; all four bands always present."""
    late = lateness_seconds()
    band_of = [
        late <= 0,
        (late > 0) & (late <= 24 * 3600),
        (late > 24 * 3600) & (late <= 72 * 3600),
        late > 72 * 3600,
    ]
    aggs = []
    for i, cond in enumerate(band_of):
        aggs.append(F.count_if(cond).alias(f"n{i}"))
        aggs.append(F.count_if(cond & (F.col(label) == 1)).alias(f"f{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(b).alias("band"), F.col(f"n{i}").alias("n"), F.col(f"f{i}").alias("fraud"))
            for i, b in enumerate(LATENESS_BANDS)]
    return wide.select(F.inline(F.array(*rows)))


def amount_quantiles_by_label(df: DataFrame, label: str = S.LABEL, value: str = "amount",
                              accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ``value`` per label.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (rank
    error at most n / accuracy), so no group is ever sorted or gathered.
    """
    v = F.col(value)
    kept = df.where(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return kept.groupBy(label).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        label, "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def distinct_accounts_by_type(df: DataFrame, col: str = S.TYPE, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct senders and receivers per category.

    HyperLogLog++ sketches merge map-side, so a merchant receiving a tenth of
    all rows never concentrates in one task.
    """
    return df.groupBy(col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("nameOrig", rsd).alias("senders"),
        F.approx_count_distinct("nameDest", rsd).alias("receivers"),
    )


def unseen_categories(new: DataFrame, history: DataFrame, col: str = S.TYPE,
                      key: str = S.KEY) -> DataFrame:
    """Non-null categories of ``new`` absent from ``history``, with distinct keys.

    Both sides are reduced to per-category rows before the anti join, so the
    join moves only category dictionaries.
    """
    seen = history.where(F.col(col).isNotNull()).select(col).distinct()
    counts = (new.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count_distinct(key).alias("n")))
    return counts.join(seen, on=col, how="left_anti")


def transaction_profile_report(df: DataFrame, label: str = S.LABEL, col: str = S.TYPE) -> DataFrame:
    """Sections ``rows, missing, by_type, by_label_type, fraud_by_type, fraud_rate``.

    One scan builds a per-(label, category) aggregate with a missing-cell
    count; every section is derived from that small table (Spark reuses the
    single exchange across the union). ``share`` is n over all rows.
    """
    missing = F.lit(False)
    for c in df.columns:
        missing = missing | is_missing(df, c)
    base = df.groupBy(label, col).agg(F.count(F.lit(1)).alias("n"), F.count_if(missing).alias("m"))
    null_str = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    rows = base.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(F.lit("rows").alias("section"), null_str.alias("type"),
                                                  null_int.alias("label"), "n")
    miss = base.agg(F.coalesce(F.sum("m"), F.lit(0)).alias("n")).select(F.lit("missing"), null_str, null_int, "n")
    by_type = base.groupBy(col).agg(F.sum("n").alias("n")).select(F.lit("by_type"), col, null_int, "n")
    by_label_type = base.select(F.lit("by_label_type"), col, F.col(label).cast("int"), "n")
    fraud_by_type = base.where(F.col(label) == 1).select(F.lit("fraud_by_type"), col,
                                                          F.col(label).cast("int"), "n")
    fraud_rate = base.where(F.col(label) == 1).agg(F.sum("n").alias("n")).select(
        F.lit("fraud_rate"), null_str, F.lit(1), F.coalesce("n", F.lit(0)).alias("n"))
    sections = rows.unionAll(miss).unionAll(by_type).unionAll(by_label_type).unionAll(
        fraud_by_type).unionAll(fraud_rate).toDF("section", "type", "label", "n")
    total = F.max(F.when(F.col("section") == "rows", F.col("n"))).over(Window.partitionBy())
    return sections.select("section", "type", "label", F.col("n").cast("bigint").alias("n"),
                           F.try_divide(F.col("n"), total).alias("share"))
