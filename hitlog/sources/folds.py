"""Which deliveries of a partitioned table count, after some were merged into folds.

A note beside the table lists the folds in force. Readers leave out the
deliveries that these cover, and folds that are not listed, so a merged copy
replaces its parts in one step. A delivery written again after it was folded
stays covered and adds nothing. :mod:`hitlog.streaming.folding` makes the folds.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlog.sources.notes import newest_notes

# The last partition column: which delivery wrote a file. Readers leave it out.
LOAD_COLUMN = "load"
LOAD_FIELD = T.StructField(LOAD_COLUMN, T.StringType())

FOLD_PREFIX = "fold~"


class Fold(NamedTuple):
    """Deliveries ``first`` to ``last`` of ``stream``, merged into load ``name``."""

    name: str
    stream: str
    first: int
    last: int
    level: int


def listed_folds(spark: SparkSession, path: str) -> list[Fold]:
    """The folds in force in the table at ``path``."""
    return [Fold(*fold) for note in newest_notes(spark, path) for fold in note.get("folds", [])]


def visible(folds: list[Fold]) -> Column:
    """Whether a load counts: listed folds, and deliveries that none of them covers.

    So does every row of a folder that was written without naming its loads.
    """
    load = F.col(LOAD_COLUMN)
    batch = F.substring_index(load, "-", -1).try_cast("long")
    covered = [load.rlike(rf"^{re.escape(f.stream)}-\d+$") & batch.between(f.first, f.last) for f in folds]
    delivered = ~load.startswith(FOLD_PREFIX) & ~reduce(Column.__or__, covered, F.lit(False))
    return load.isNull() | delivered | load.isin([f.name for f in folds])
