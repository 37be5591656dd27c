"""Find licence statements: fixed phrases, and passages that contain most of a template's words.

A passage is a run of consecutive words, wherever lines end. It matches a
template when it holds at least ``THRESHOLD`` of the template's distinct words
and the template's length is at least that share of its own. The words of each
template are ordered from rare to frequent by how often the corpus holds them; a
matching passage must hold one of the first few (the prefix), so only those words
are joined with the corpus. Texts are cut into overlapping blocks, so that each
passage lies in one. Blocks with too few of the template's words are dropped, and
in the rest every passage is compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fraudlens.llm.text import small, words
from fraudlens.sources.tables import read_table
from fraudlens.storage import stage

THRESHOLD = 0.8
#: Up to so many document ids are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000

#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


class Template(NamedTuple):
    """A licence statement: its label, its text, words that a passage must hold and words that it must not hold.

    Many statements differ only in the licence's name, so the name's words are
    required, and words that make it another licence are barred.
    """

    label: str
    text: str
    required: tuple[str, ...] = ()
    barred: tuple[str, ...] = ()


_VARIANTS = ("nc", "sa", "nd", "noncommercial", "sharealike", "noderivatives", "noderivs")

#: Licence statements as their owners word them.
TEMPLATES = [
    Template("mit", "Released under the MIT License.", ("mit",)),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                    "and associated documentation files, to deal in the Software without restriction"),
    Template("apache", "Licensed under the Apache License, Version 2.0.", ("apache",)),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This work is licensed under the GNU General Public License, version 3.", ("gnu", "general", "public")),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License as published by the Free Software Foundation", ("gnu",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("mozilla",)),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0.", ("cc", "by", "nc"), ("sa", "nd")),
    Template("cc-by", "Licensed under CC BY 4.0.", ("cc", "by"), _VARIANTS),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
             ("creative", "commons", "attribution"), _VARIANTS),
]


def _words_of(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.explode(words("text")).alias("token"))


def _best_passage(held: str, wanted: str, length: str, required: str, barred: str) -> Column:
    """Most distinct ``wanted`` words of a run of at most ``length`` words of ``held`` with all required and no barred words."""
    starts = F.filter(F.sequence(F.lit(1), F.size(held)), lambda i: F.array_contains(wanted, F.element_at(held, i)))
    runs = F.transform(starts, lambda i: F.slice(held, i, F.col(length)))

    def before_barred(run: Column) -> Column:
        places = F.filter(F.transform(barred, lambda word: F.array_position(run, word)), lambda at: at > 0)
        return F.slice(run, F.lit(1), F.coalesce(F.array_min(places) - 1, F.size(run)).cast("int"))

    named = F.filter(F.transform(runs, before_barred), lambda run: F.size(F.array_except(required, run)) == 0)
    return F.array_max(F.transform(named, lambda run: F.size(F.array_intersect(wanted, run))))


def template_matches(docs: DataFrame, templates: Sequence[Template] = TEMPLATES,
                     threshold: float = THRESHOLD) -> DataFrame:
    """Every (doc_id, label, containment) of the passages whose containment reaches ``threshold``.

    The templates are a constant of the library, so their words are always small
    enough to broadcast.
    """
    spark = docs.sparkSession
    whole = (
        spark.createDataFrame([(i, t.label, t.text, list(t.required), list(t.barred)) for i, t in enumerate(templates)],
                              "template int, label string, text string, required array<string>, barred array<string>")
        .select("template", "label", "required", "barred", words("text").alias("words"))
        .withColumn("length", F.ceil(F.size("words") / F.lit(threshold) - 1e-9).cast("int"))
        .withColumn("need", F.ceil(F.size(F.array_distinct("words")) * F.lit(threshold) - 1e-9).cast("int"))
        .where("need > 0")
    )
    columns = ["template", "label", "required", "barred", "length", "need"]
    tokens = whole.select(*columns, F.explode(F.array_distinct("words")).alias("token"))
    counts = stage(
        _words_of(docs).join(F.broadcast(tokens.select("token").distinct()), "token").groupBy("token").count(),
        "licence_word_counts")
    prefix = stage(
        tokens.join(F.broadcast(counts), "token", "left").groupBy(*columns)
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)), "token")))["token"].alias("wanted"))
        .select("*", F.explode(F.slice("wanted", 1, F.size("wanted") - F.col("need") + 1)).alias("token")),
        "licence_prefixes")
    # only documents that hold a prefix word at all are cut into blocks
    possible = stage(
        _words_of(docs).join(F.broadcast(prefix.select("token").distinct()), "token").select("doc_id").distinct(),
        "licence_candidates")
    longest = whole.agg(F.max("length")).first()[0] or 1
    rare = F.array(*(F.lit(r.token) for r in prefix.select("token").distinct().collect())).cast("array<string>")
    # a block begins every ``longest`` words and has room for the longest passage that begins in it
    blocks = (
        docs.select("doc_id", "text").join(small(possible, BROADCAST_ROWS), "doc_id")
        .select("doc_id", words("text").alias("words"))
        .select("doc_id", F.explode(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(longest)),
            lambda i: F.slice("words", i, 2 * longest))).alias("held"))
        .select("doc_id", "held", F.explode(F.array_intersect("held", rare)).alias("token"))
    )
    shared = F.array_intersect("wanted", "held")
    containment = _best_passage("held", "wanted", "length", "required", "barred") / F.size("wanted")
    return (
        # a block that holds several prefix words is compared once, at the rarest
        blocks.join(F.broadcast(prefix), "token").where((F.size(shared) >= F.col("need")) & (F.get(shared, 0) == F.col("token")))
        .select("doc_id", "label", containment.alias("containment"))
        .where(F.col("containment") >= threshold - 1e-9).distinct()
    )


def phrase_places(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, places) with each place of a phrase as (at, label), words counted from 0."""
    def places(label: str, phrase: list[str]):
        starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.forall(
            F.array(*(F.get("words", i + k) == F.lit(w) for k, w in enumerate(phrase))),
            lambda same: F.coalesce(same, F.lit(False))))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))

    none = F.array().cast("array<struct<at:int,label:string>>")
    found = F.concat(*(places(label, phrase) for label, phrase in PHRASES.items()))
    return docs.select("doc_id", words("text").alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(F.array_contains("words", "license"), found).otherwise(none).alias("places"))


def licence_scan(docs: DataFrame) -> DataFrame:
    """One row per document with its licence phrases and template matches.

    Columns: doc_id, n_words, n_base (phrase places), first_word, last_word
    (smallest and largest place, null without one), base_labels, labels (both
    sorted arrays; labels also holds the templates' labels) and score (1 with a
    phrase, else the best containment, else 0). Null and empty texts have no
    words. Rows that repeat a doc_id share their template matches; rows without
    a doc_id have phrases only.
    """
    matched = template_matches(docs).groupBy("doc_id").agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("containment"))
    at, labels = F.col("places.at"), F.array_distinct("places.label")
    return phrase_places(docs).join(matched, "doc_id", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.array_sort(labels).alias("base_labels"),
        F.array_sort(F.array_union(labels, F.coalesce("matched", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and matched templates of every document, labels comma-joined."""
    return licence_scan(read_table(spark, data_dir, "documents")).withColumns(
        {c: F.array_join(c, ",") for c in ("base_labels", "labels")})
