"""The corpus operators applied to a folder of tables, each with its usual settings.

Every function takes ``(spark, tables_dir)`` and returns one row per document,
piece or match, with identifiers and measures instead of whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm import alignment, bpe, corpus, fuzzy_lines, katz, mixing, neighbours, packing, quality, repeats, sharding, simhash

CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def vocabulary_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the vocabulary ``name`` in the folder that TOKENIZER_DIR names, by default 50k byte-level."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = corpus.documents(spark, tables_dir)
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        bpe.token_count(vocabulary_file(vocabulary)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every document's tokens lie in the packed training sequences, with checksums."""
    return piece_digests(packing.pack(corpus.documents(spark, tables_dir), vocabulary_file(vocabulary)))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with the length and CRC-32 of their token ids instead of the ids."""
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture with source weights 5, 2, 1 takes."""
    taken = mixing.mix(corpus.documents(spark, tables_dir), SOURCE_WEIGHTS)
    return taken.select("doc_id", "source", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal, and the first document of its group."""
    groups = simhash.near_duplicates(corpus.documents(spark, tables_dir))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def metadata_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 40 shards of near equal bytes, close in size, source and language."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long")
    checksum = F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    items = corpus.documents(spark, tables_dir).select(
        "doc_id", "source", "lang", size.alias("size"), checksum.alias("text_crc32")
    )
    for column in ("source", "lang"):
        items = sharding.with_place(items, column, f"{column}_place")
    near = {"size": F.log2("size"), "source": F.col("source_place"), "lang": F.col("lang_place")}
    placed = sharding.kd_shards(items, "doc_id", "size", near, SHARDS)
    return placed.select(
        "item.doc_id", "item.size", "item.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    judged = quality.apply_quality_rules(corpus.documents(spark, tables_dir))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc.doc_id", *[f"measures.{m}" for m in measures], "base_failed", "kept",
        "measures.n_removed_lines", "measures.n_removed_words",
    )


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    return neighbours.nearest(corpus.embeddings(spark, tables_dir), F.col("vec_id") % 20 == 0)


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of lines, and the numbers of those that repeat earlier lines."""
    docs = corpus.documents(spark, tables_dir)
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return (
        docs.select("doc_id", lines.alias("n_lines")).join(fuzzy_lines.removed_lines(docs), "doc_id", "left")
        .select("doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed"))
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document under a backoff model learnt from six sevenths of them, chosen by a hash of the key."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return katz.score(corpus.documents(spark, tables_dir), fold != 2)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text in runs of 100 bytes or more, and a digest of the rest."""
    found = repeats.repeated_passages(corpus.documents(spark, tables_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut each document, and how common its pairs of tokens are."""
    a, b = vocabulary_file(), vocabulary_file(name="piece_bpe_32k.model")
    return alignment.alignments(corpus.documents(spark, tables_dir), a, b)
