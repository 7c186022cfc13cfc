"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table that is
written before the next stage reads it. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm import corpus, fuzzy_lines, mixing, packing, quality, simhash
from hitlog.llm.queries import SOURCE_WEIGHTS, vocabulary_file


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, counted anew from the changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove bad lines, and documents that fail the quality rules."""
    return recounted(quality.kept_documents(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones, exactly or nearly."""
    return recounted(fuzzy_lines.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources reach their target weights."""
    return recounted(mixing.mixed_documents(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, vocabulary_file())


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = corpus.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
