"""Preparation of a training corpus: from raw documents to packed sequences in five stages.

Every stage takes all that the one before it kept, and is written as Parquet before the next starts,
so a lost executor or a failed stage costs no finished work.  What a stage wrote on the way is deleted then.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm import decontamination, language, packing, similarity, templates
from silt.llm.tables import saved_alone
from silt.sources.catalog import quote
from silt.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a single letter.

    Where no document is labelled there is no language to compare with, and all texts with a letter stay.
    """
    profiles = language.learn_profiles(docs) if "lang" in docs.columns else None
    if not profiles or not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(F.col("text"), profiles)["lang_pred"] != language.UNDETERMINED)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop recurring lines and count the letters that are left."""
    cleaned = templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near copies, keep the one with the smallest doc_id."""
    return similarity.without_copies(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    checked = decontamination.with_leaks(docs, read_table(spark, folder, "benchmark"), "_silt_leaks")
    return checked.where(F.size("_silt_leaks") == 0).select(*[quote(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_copies", keep_one_of_each_group),
    ("decontamination", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table in ``folder`` and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved_alone(partial(stage, spark, docs, folder), name)
    return docs
