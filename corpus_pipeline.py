"""From raw documents to training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; the next one
reads it back from Parquet. All stages but the last return documents with their
columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fraudlens.llm.decontamination import without_contaminated
from fraudlens.llm.exact_dedup import without_copies
from fraudlens.llm.jaccard_join import one_of_each
from fraudlens.llm.packing import VOCABULARY, packed_sequences
from fraudlens.llm.toxicity import without_toxic
from fraudlens.sources.tables import read_table
from fraudlens.storage import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name)
    return docs
