"""Shared pieces of the corpus operators: tables, frozen intermediate results, words."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.session import checkpoint_root, scratch_path
from hitlog.sources.tables import table_path

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return: the separators of bytes.split().
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def frozen(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the shared checkpoint folder, with their lineage cut."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once as a compressed Parquet table in the shared scratch folder, and read back."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column, empty for NULL, for use in Python functions."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def word_count(column: str = "text") -> Column:
    """Number of words of a text, 0 for NULL, without building the words."""
    spaced = F.regexp_replace(F.coalesce(F.col(column), F.lit("")), WORD, "w")
    return F.length(spaced) - F.length(F.translate(spaced, "w", ""))


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no run of equal ``key`` values is cut between two frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame[key].iloc[-1]
        start = int(frame[key].searchsorted(last))
        if start == 0 and held and held[0][key].iloc[0] == last:
            held.append(frame)
            continue
        if start or held:
            yield pd.concat([*held, frame.iloc[:start]], ignore_index=True)
        held = [frame.iloc[start:]]
    if held:
        yield pd.concat(held, ignore_index=True)
