"""What visitors and operators meet: incidents, the health of pages, and visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.numbers import is_error

SLOT_SECONDS = 300
SLOT_REQUESTS = 10  # fewer say little about a slot
FAILING_SHARE = 0.5
VISIT_PAUSE_SECONDS = 1800


def errors(response: str = "response") -> Column:
    return F.count(F.when(is_error(F.col(response)), True))


def incidents(rows: DataFrame) -> DataFrame:
    """Stretches of five-minute slots in which at least half of the requests failed, and what failed most.

    Rows are counted per slot, status and URL first, so that neither a busy slot nor a
    long incident is gathered in one task; only slots, of which a year has 105,120,
    are put in order. Ties go to the first text.
    """
    slot = F.floor(F.unix_micros("time") / (SLOT_SECONDS * 1_000_000)).alias("slot")
    latency = F.col("latency").cast("long")
    counts = rows.where("time IS NOT NULL").groupBy(slot, "response", "url").agg(
        F.count(F.lit(1)).alias("requests"), errors().alias("errors"),
        F.sum(latency).alias("latency_sum"), F.count(latency).alias("latency_count"),
    )
    sums = ["requests", "errors", "latency_sum", "latency_count"]
    slots = counts.groupBy("slot").agg(*[F.sum(c).alias(c) for c in sums])
    failing = slots.where((F.col("requests") >= SLOT_REQUESTS) & (F.col("errors") >= FAILING_SHARE * F.col("requests")))
    failing = failing.withColumn("incident", F.col("slot") - F.row_number().over(Window.orderBy("slot")))
    found = failing.groupBy("incident").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last"), *[F.sum(c).alias(c) for c in sums]
    )
    failed = counts.where("errors > 0").join(failing.select("slot", "incident"), "slot")
    for key in ("response", "url"):
        most = failed.where(F.col(key).isNotNull()).groupBy("incident", key).agg(F.sum("errors").alias("n"))
        rank = F.row_number().over(Window.partitionBy("incident").orderBy(F.desc("n"), key))
        most = most.withColumn("rank", rank).where("rank = 1").select("incident", F.col(key).alias(f"top_{key}"))
        found = found.join(most, "incident", "left")
    return found.select(
        F.timestamp_seconds(F.col("first") * SLOT_SECONDS).alias("incident_start"),
        F.timestamp_seconds((F.col("last") + 1) * SLOT_SECONDS).alias("incident_end"),
        "requests",
        "errors",
        F.when(F.col("latency_count") > 0, F.col("latency_sum") / F.col("latency_count")).alias("avg_latency"),
        "top_response",
        "top_url",
    )


def page_health(rows: DataFrame) -> DataFrame:
    """Requests, errors and exact latency percentiles of each page, a URL up to its first ``?`` or ``#``.

    Equal latencies of a page are counted before the shuffle, and the percentiles
    are read off the running count, so a page with a large part of all requests
    takes one row per different latency.
    """
    page = F.regexp_extract("url", r"(?s)^[^?#]*", 0).alias("page")
    counts = rows.where("url IS NOT NULL").groupBy(page, "latency").agg(
        F.count(F.lit(1)).alias("n"), errors().alias("errors")
    )
    known = F.when(F.col("latency").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy("page").orderBy(F.asc_nulls_first("latency"))
    every = Window.partitionBy("page")
    ranked = counts.select("*", F.sum(known).over(whole).alias("upto"), F.sum(known).over(every).alias("known"))

    def percentile(p: int) -> Column:
        enough = 100 * F.col("upto") >= p * F.col("known")
        return F.min(F.when(enough, F.col("latency"))).alias(f"latency_p{p}")

    return ranked.groupBy("page").agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("errors"), *map(percentile, (50, 95, 99))
    )


def visits(rows: DataFrame) -> DataFrame:
    """Each visitor's requests, cut into visits where more than 30 minutes pass without one.

    Requests are first summed up per visitor and half hour, cut into bursts there,
    and only then put together, so a host that never pauses spreads over many tasks.
    """
    pause = VISIT_PAUSE_SECONDS * 1_000_000
    micros = F.unix_micros("time")
    entry = F.min(F.struct(micros.alias("at"), F.col("url").isNull().alias("none"), "url")).alias("entry")
    # No gap inside a span of 30 minutes is longer than that, so each span is one burst.
    bursts = rows.where("host IS NOT NULL AND time IS NOT NULL").groupBy("host", F.floor(micros / pause).alias("span")).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last"),
        F.count(F.lit(1)).alias("requests"), errors().alias("errors"), entry,
    )
    order = Window.partitionBy("host").orderBy("first")
    new = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True)).cast("int")
    numbered = bursts.withColumn("new", new).withColumn("visit", F.sum("new").over(order))
    found = numbered.groupBy("host", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.min("entry").alias("entry"),
    )
    return found.select(
        "host", F.timestamp_micros("first").alias("visit_start"), F.timestamp_micros("last").alias("visit_end"),
        "requests", "errors", F.col("entry.url").alias("entry_url"),
    )
