"""Find secrets in texts: known forms, and strings that pass a battery of randomness tests.

Known forms are assignments to a secret-like name, access keys and long runs of
hexadecimal digits. Any other unbroken string of ``LEAST_LENGTH`` characters or
more is a candidate. Its encoding is inferred from its characters, and three
tests ask whether it could be random in that encoding: chi-squared uniformity
over the alphabet, runs above and below the middle, and correlation between
neighbours. Candidates whose randomness is rejected are ordinary text. The
rejections are chosen by the Benjamini-Hochberg rule with weights in proportion
to length, so that of all strings set aside at most the share ``FALSE_SHARE`` is
expected to be random after all; longer strings, where the tests see more, take
a larger part of that allowance. What is left counts as a secret.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fraudlens.llm.text import whole
from fraudlens.sources.tables import read_table
from fraudlens.storage import stage

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_DIGITS = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]
FALSE_SHARE = 0.01
_SPANS = "array<struct<start:int,rank:int,end:int>>"
#: Matches whose lengths are added up together.
_BLOCK = 64

#: Encodings from the narrowest: pattern of the whole string, alphabet.
ENCODINGS = [
    (r"^[0-9]+$", string.digits),
    (r"^([0-9a-f]+|[0-9A-F]+)$", string.digits + "abcdef"),
    (r"^[A-Za-z]?[a-z]+$", string.ascii_lowercase),
    (r"^[A-Z2-7]+$", string.ascii_uppercase + "234567"),
    (r"", string.ascii_letters + string.digits + "+/"),
]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it, even for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _running(lengths: Column, levels: int = 3) -> Column:
    """Running totals of an array, in blocks of ``_BLOCK`` elements, so that long arrays take little more than linear time."""
    total = lambda first, count: F.aggregate(F.slice(lengths, first + 1, count), F.lit(0), lambda sum_, n: sum_ + n)
    if not levels:
        return F.transform(lengths, lambda _, i: total(F.lit(0), i + 1))
    block = lambda i: F.floor(i / _BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), block(F.size(lengths))), lambda b: total(b * _BLOCK, F.lit(_BLOCK)))
    return _once(blocks, lambda sums: _once(_running(sums, levels - 1), lambda before: F.transform(
        lengths, lambda _, i: total(block(i) * _BLOCK, i % _BLOCK + 1) + F.when(block(i) > 0, F.get(before, block(i) - 1)).otherwise(0))))


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """The pattern's matches (start, end, string) whose ``group`` has ``least`` characters or more.

    The pieces between the matches and the matches themselves add up to the
    text, so running totals of their lengths give every position in code points.
    """
    lengths = lambda strings: F.transform(strings, F.char_length)
    found = lambda part: F.regexp_extract_all(text, F.lit(pattern), F.lit(part))

    def spans(strings: Column) -> Column:
        steps = F.zip_with(F.slice(lengths(F.split(text, pattern, -1)), F.lit(1), F.size(strings)), lengths(strings), lambda a, b: a + b)
        ends = _once(steps, lambda sizes: _running(sizes))
        rows = F.arrays_zip(ends.alias("end"), strings.alias("string"), lengths(found(group)).alias("size"))
        return F.transform(F.filter(rows, lambda r: r["size"] >= least), lambda r: F.struct(
            (r["end"] - F.char_length(r["string"])).alias("start"), r["end"].alias("end"), r["string"].alias("string")))

    return F.when(F.regexp_like(text, F.lit(pattern)), _once(found(0), spans)).otherwise(F.array())


def _known(text: Column, pattern: str, kind: str, group: int, least: int) -> Column:
    return F.transform(_matches(text, pattern, group, least), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"))).cast(_SPANS)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the normal distribution, by a logistic fit that holds to 2e-4."""
    return 1 / (1 + F.exp(F.least(0.07056 * z * z * z + 1.5976 * z, F.lit(300.0))))


def randomness(candidates: DataFrame) -> DataFrame:
    """Add ``p``, the smallest p-value of the three tests (times three), to rows with a ``token``."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.regexp_like("token", F.lit(pattern)), F.lit(letters)).otherwise(alphabet)
    same_case = F.when(F.length("alphabet") < 32, F.lower("token")).otherwise(F.translate("token", "-_", "+/"))
    letter = lambda text: lambda i: F.substring(text, i, F.lit(1))
    rows = (
        candidates.withColumn("alphabet", alphabet).withColumn("code", same_case)
        .withColumn("k", F.length("alphabet")).withColumn("n", F.length("code"))
        .withColumn("codes", F.transform(
            F.sequence(F.lit(1), F.col("n")),
            lambda i: (F.position(letter("code")(i), F.col("alphabet")) - 1 - (F.col("k") - 1) / 2)))
        .withColumn("squares", F.aggregate(
            F.sequence(F.lit(1), F.col("k")), F.lit(0.0), lambda total, i: total + F.pow(
                F.col("n") - F.length(F.replace("code", letter("alphabet")(i), F.lit(""))), F.lit(2))))
    )
    freedom = F.col("k") - 1
    chi = F.greatest(F.col("k") / F.col("n") * F.col("squares") - F.col("n"), F.lit(1e-9))
    uniform = (F.pow(chi / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))
    pairs = F.zip_with(F.slice("codes", F.lit(1), F.col("n") - 1), F.slice("codes", F.lit(2), F.col("n") - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0)))
    runs = (changes - (F.col("n") - 1) / 2) / F.sqrt((F.col("n") - 1) / 4)
    serial = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"]) / (
        F.sqrt(F.col("n") - 1) * (F.col("k") * F.col("k") - 1) / 12)
    p = F.least(_upper_tail(uniform), 2 * _upper_tail(F.abs(runs)), 2 * _upper_tail(F.abs(serial)))
    return rows.withColumn("p", F.least(3 * p, F.lit(1.0))).drop("alphabet", "code", "k", "n", "codes", "squares")


def random_strings(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """(doc_id, start, end) of the candidates that the tests leave as random."""
    spans = docs.select("doc_id", F.explode(_matches(whole("text"), CANDIDATE, 0, 0)).alias("span"))
    tested = stage(randomness(spans.select("doc_id", "span.start", "span.end", F.col("span.string").alias("token")))
                   .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("length"), "p"), "tested_strings")
    count, mean = tested.agg(F.count("*"), F.avg("length")).first()
    if not count:
        return tested.select("doc_id", "start", "end")
    # p-values in steps of a twentieth of a decimal power: the table of steps has a fixed size
    step = F.greatest(F.floor(-20 * F.log10(F.greatest("p", F.lit(1e-100)) * mean / F.col("length"))), F.lit(0))
    steps = tested.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    cut, rejected = float("inf"), 0
    for row in steps:
        rejected += row["count"]
        if 10 ** (-row["step"] / 20) <= false_share * rejected / count:
            cut = row["step"]
    return tested.where(step < cut).select("doc_id", "start", "end")


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, base and spans, arrays of (start, rank, end).

    ``base`` holds the known forms, ``spans`` those and the random strings; rank
    is the place in ``KINDS``. Positions are code points, the end is exclusive.
    Null and empty texts have no spans. Rows that repeat a doc_id share the
    random strings found under it; rows without a doc_id have known forms only.
    """
    text = whole("text")
    base = F.array_sort(F.concat(
        _known(text, ASSIGNMENT, "assign", 2, 6), _known(text, ACCESS_KEY, "access", 0, 20),
        _known(text, HEX_DIGITS, "hex", 0, 24)))
    found = random_strings(docs).distinct().groupBy("doc_id").agg(F.collect_list(
        F.struct("start", F.lit(KINDS.index("random")).alias("rank"), "end")).alias("random"))
    return docs.select("doc_id", base.alias("base")).join(found, "doc_id", "left").select(
        "doc_id", "base",
        F.array_sort(F.concat("base", F.coalesce("random", F.array()).cast(_SPANS))).alias("spans"))


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
