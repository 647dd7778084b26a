"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as written to the shared
work folder, and returns those that go on, with the columns of ``documents``; the
last returns the place of every document in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm import language_id, near_duplicates, packing, quality_rules, secrets
from waterline.llm.common import stored

MIN_LANGUAGE_SCORE = 0.35


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules and their host's verdict.

    NULL and empty texts have no words and go. Repeated rows are judged alike.
    """
    return quality_rules.passing(docs)


def language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones have.

    NULL texts, texts without letters and undecided ones go; without any label, all do.
    Repeated rows are judged alike.
    """
    found = language_id.identify(docs, language_id.train(docs), *docs.columns)
    return found.where((F.col("_lang") != language_id.UNKNOWN) & (F.col("_lang_score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def near_duplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates.

    Texts without words, NULL ones included, all stay. Of repeated rows one stays.
    """
    return near_duplicates.one_per_class(docs)


def secret(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, their secrets masked and their length brought up to date.

    NULL texts stay NULL, empty ones empty; repeated rows are masked alike.
    """
    masked = secrets.without_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document in the training sequences.

    NULL and empty texts have a place too, of no length; repeated rows have one each.
    """
    return packing.pack_texts(docs)


STAGES = [("quality rules", quality), ("language", language), ("near duplicates", near_duplicate), ("secrets", secret), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
