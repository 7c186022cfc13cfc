"""Mixing sources towards target weights by apportioning words.

Every source gets a target number of words by its weight, at most
``max_repeats`` times what it has; what a full source cannot take is shared
again by weight. The words of the mix go to the sources by highest quotient
target / (2k - 1), k = 1, 2, ... (Sainte-Laguë), which gives each source a whole
number of words. Documents fall into shards by hash. Each shard gives its part of
a source's words; what rounding leaves over is carried to the source's next shard.
A source's documents in a shard lie end to end in seeded order; they are taken
whole as often as possible, the rest is a run of words from a seeded start.

All steps are DataFrame operations. A document without words takes no part
(``taken`` 0). NULL is a source like any other. Equal input gives an equal mix,
however it is partitioned; repeated rows with one ``doc_id`` may swap places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.llm.corpus import WORD, frozen, word_count
from hitlog.operators.ranking import numbered

TOTAL_RATIO = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 100  # runs start at multiples of this
SHARD_WORDS = 250_000
SEED = 17


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``(source, weight)``: ``weights`` in turn over the distinct sources, by code point, NULL last."""
    ranked = numbered(sources.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1
    return ranked.select("source", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"))


def source_targets(sources: DataFrame, total_ratio: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to ``(source, weight, source_size)``: words by weight, capped and reshared.

    Each round fills the sources whose share exceeds their limit and deals the
    rest anew by weight, until no share exceeds one. Only two sums per round
    reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    full = F.lit(False)
    filled = -1
    while True:
        sums = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, limit)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
            F.count_if(full).alias("filled"),
        ).first()
        per_weight = ((sums["words"] or 0) * total_ratio - (sums["fixed"] or 0.0)) / (sums["weight"] or 1.0)
        share = F.col("weight") * F.lit(per_weight)
        if sums["filled"] == filled:
            return sources.withColumn("target", F.when(full, limit).otherwise(share))
        filled = sums["filled"]
        full = full | (share > limit)


def seats(sources: DataFrame) -> DataFrame:
    """Add ``words`` to ``(source, target, ...)``: Sainte-Laguë seats of one word each.

    Rounding the quotas for slightly fewer and slightly more seats than there
    are brackets each source's result, so only a few quotients per source are
    ranked, not one per word.
    """
    sums = sources.agg(F.sum("target"), F.count(F.lit(1))).first()
    total, half = sums[0] or 0.0, sums[1] / 2
    quota = F.col("target") / F.lit(total or 1.0)
    bracketed = frozen(
        sources.withColumn("least", F.greatest(F.lit(0), F.floor(quota * (round(total) - half) + 0.5)))
        .withColumn("most", F.floor(quota * (round(total) + half) + 0.5) + 1)
    )
    open_seats = round(total) - (bracketed.agg(F.sum("least")).first()[0] or 0)
    candidates = bracketed.withColumn("k", F.explode(F.sequence(F.col("least") + 1, F.col("most"))))
    quotient = F.col("target") / (2 * F.col("k") - 1)
    order = [quotient.desc(), F.col("source").asc_nulls_last()]
    won = (F.col("place") <= open_seats).cast("long")
    own = [F.col(c) for c in sources.columns]
    return (
        numbered(candidates, order, "place")
        .groupBy(*own, "least")
        .agg(F.sum(won).alias("won"))
        .select(*own, (F.col("least") + F.col("won")).alias("words"))
    )


def overlap(start: Column, end: Column, low: Column, high: Column) -> Column:
    """Length of the part of ``[start, end)`` inside ``[low, high)``."""
    return F.greatest(F.lit(0), F.least(end, high) - F.greatest(start, low))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...],
    total_ratio: float = TOTAL_RATIO,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: how many of its words the mix takes, and which.

    The mix repeats the whole document ``rounds`` times and adds its words from
    number ``first_from`` (0-based) on, ``first_words`` of them, and the
    document's first ``second_words`` words.
    """
    sized = frozen(docs.select("doc_id", "source", word_count().cast("long").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = cyclic_weights(totals, weights).alias("w")
    sources = frozen(
        totals.alias("t")
        .join(weighted, F.col("t.source").eqNullSafe(F.col("w.source")))
        .select("t.source", "source_size", "weight")
    )
    targets = frozen(seats(source_targets(sources, total_ratio, max_repeats)))

    words = sources.agg(F.sum("source_size")).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(words // shard_words + 1))
    dealt = sized.withColumn("shard", shard)
    cells = (
        dealt.groupBy("shard", "source").agg(F.sum("size").alias("cell_words")).alias("c")
        .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select("shard", "t.source", "cell_words", "source_size", "target", "words")
    )
    so_far = F.sum("cell_words").over(Window.partitionBy("source").orderBy("shard"))
    ratio = F.col("words") / F.greatest("source_size", F.lit(1))
    held = F.greatest("cell_words", F.lit(1))
    due = F.round(ratio * F.col("so_far")) - F.round(ratio * (F.col("so_far") - F.col("cell_words")))
    quotas = (
        cells.withColumn("so_far", so_far)
        .withColumn("due", F.least(due.cast("long"), max_repeats * F.col("cell_words")))
        .withColumn("rounds", F.floor(F.col("due") / held))
        .withColumn("run", F.col("due") % held)
        .withColumn("low", F.pmod(F.xxhash64("shard", "source", F.lit(seed)), F.ceil(held / block_words)) * block_words)
    )

    order = Window.partitionBy("shard", "source").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = dealt.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    start, end, low = F.col("end") - F.col("size"), F.col("end"), F.col("low")
    high = low + F.col("run")
    first = overlap(start, end, low, high)
    # A run past the last word goes on at the first one.
    second = overlap(start, end, F.lit(0), high - F.col("cell_words"))
    same = (F.col("d.shard") == F.col("q.shard")) & F.col("d.source").eqNullSafe(F.col("q.source"))
    return (
        placed.alias("d").join(quotas.alias("q"), same)
        .select(
            "doc_id", "d.source", "size", "source_size", "target", "rounds",
            F.greatest(F.lit(0), low - start).alias("first_from"),
            first.alias("first_words"),
            second.alias("second_words"),
        )
        .withColumn("taken", F.col("rounds") * F.col("size") + F.col("first_words") + F.col("second_words"))
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """The mixture itself, with the columns of ``docs``: whole texts as often as taken, then parts of texts.

    Rows that share a ``doc_id`` are taken alike.
    """
    taken = mix(docs, weights).where("taken > 0").dropDuplicates(["doc_id"])
    taken = taken.select(F.col("doc_id").alias("key"), "rounds", "first_from", "first_words", "second_words")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("key")).join(taken, "key")
    words = F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))

    def part(start: Column, count: str) -> Column:
        own = F.array_join(F.slice(words, (start + 1).cast("int"), F.col(count).cast("int")), "")
        return F.when(F.col(count) > 0, F.array(own)).otherwise(F.array().cast("array<string>"))

    whole = F.array_repeat("doc.text", F.col("rounds").cast("int"))
    texts = F.concat(whole, part(F.col("first_from"), "first_words"), part(F.lit(0), "second_words"))
    each = rows.select("doc", F.explode(texts).alias("taken_text"))
    return each.select(*[F.col("taken_text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns])
