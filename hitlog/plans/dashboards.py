"""Dashboards: the history report in a single pass, and the six panels of the live view.

The history report has five panels over the same rows: mean latency per minute (every
minute, gaps included), requests per minute and method, requests per method,
the top URLs and requests per error status. Instead of five scans, the rows are
grouped once with GROUPING SETS — one Expand, one partial aggregate per task,
one shuffle — and each panel reads its own grouping set from that result. The
grouped result (one row per minute, minute and method, method, URL and error
status: far smaller than the input) is checkpointed to the shared checkpoint
folder, so the input is scanned once however many panels read it.

Output rows: ``(panel, time_minute, label, value)``; ``time_minute`` is set only
for the two per-minute panels and ``label`` is NULL for the latency panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.functions.numbers import is_error
from hitlog.functions.timeparse import floor_minute
from hitlog.operators import ranking, traffic
from hitlog.operators.traffic import minute_spine
from hitlog.session import checkpoint_root

LATENCY_PANEL = "latency_per_minute"
REQUESTS_PANEL = "requests_by_minute_method"
METHODS_PANEL = "method_counts"
URLS_PANEL = "top_urls"
ERRORS_PANEL = "error_distribution"

PANEL_KEYS = ["time_minute", "method", "url", "error_response"]

# The grouping set each panel reads, as the keys it groups by.
PANEL_SETS = {
    LATENCY_PANEL: ["time_minute"],
    REQUESTS_PANEL: ["time_minute", "method"],
    METHODS_PANEL: ["method"],
    URLS_PANEL: ["url"],
    ERRORS_PANEL: ["error_response"],
}


def _panel_rows(grouped: DataFrame, panel: str) -> DataFrame:
    """The rows of one grouping set, with NULL keys of that set dropped."""
    keys = PANEL_SETS[panel]
    chosen = [F.col(f"g_{k}") == (0 if k in keys else 1) for k in PANEL_KEYS]
    present = [F.col(k).isNotNull() for k in keys]
    condition = chosen[0]
    for c in chosen[1:] + present:
        condition = condition & c
    return grouped.where(condition)


def _stack(rows: DataFrame, panel: str, minute, label) -> DataFrame:
    return rows.select(
        F.lit(panel).alias("panel"),
        minute.cast("timestamp").alias("time_minute"),
        label.cast("string").alias("label"),
        F.col("value").cast("double").alias("value"),
    )


def history_panels(rows: DataFrame, top_k: int = 5) -> DataFrame:
    """The five history panels over ``rows`` (already cut to the report's time span)."""
    keyed = rows.where(F.col("time").isNotNull()).select(
        floor_minute(F.col("time")).alias("time_minute"),
        "method",
        "url",
        F.when(is_error(F.col("response")), F.col("response")).alias("error_response"),
        "latency",
    )
    grouped = keyed.groupingSets([PANEL_SETS[p] for p in PANEL_SETS], *PANEL_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("latency").alias("avg_latency"),
        *[F.grouping(k).alias(f"g_{k}") for k in PANEL_KEYS],
    )
    checkpoint_root(rows.sparkSession)
    grouped = grouped.checkpoint(eager=True)

    per_minute = _panel_rows(grouped, LATENCY_PANEL).select("time_minute", "avg_latency")
    bounds = per_minute.agg(F.min("time_minute").alias("lo"), F.max("time_minute").alias("hi"))
    latency = minute_spine(bounds).join(per_minute, "time_minute", "left")
    latency = latency.select("time_minute", F.col("avg_latency").alias("value"))

    requests = _panel_rows(grouped, REQUESTS_PANEL).select("time_minute", "method", F.col("n").alias("value"))
    methods = _panel_rows(grouped, METHODS_PANEL).select("method", F.col("n").alias("value"))
    urls = (
        _panel_rows(grouped, URLS_PANEL)
        .select("url", F.col("n").alias("value"))
        .orderBy(F.desc("value"), F.asc("url"))
        .limit(top_k)
    )
    errors = _panel_rows(grouped, ERRORS_PANEL).select("error_response", F.col("n").alias("value"))

    no_minute = F.lit(None)
    return (
        _stack(latency, LATENCY_PANEL, F.col("time_minute"), F.lit(None))
        .unionByName(_stack(requests, REQUESTS_PANEL, F.col("time_minute"), F.col("method")))
        .unionByName(_stack(methods, METHODS_PANEL, no_minute, F.col("method")))
        .unionByName(_stack(urls, URLS_PANEL, no_minute, F.col("url")))
        .unionByName(_stack(errors, ERRORS_PANEL, no_minute, F.col("error_response")))
    )


# The live view: six panels over one calendar minute ----------------------------

LATENCY_POINTS_PANEL = "latency_points"
RECENT_PANEL = "recent_logs"

# The live panels drawn as charts (the newest-rows panel is a table).
CHART_PANELS = [LATENCY_POINTS_PANEL, REQUESTS_PANEL, METHODS_PANEL, URLS_PANEL, ERRORS_PANEL]


def live_panels(minute_rows: DataFrame, top_k: int = 10, recent: int = 10) -> dict[str, DataFrame]:
    """The six live panels over the rows of one minute (see :func:`hitlog.operators.filters.current_minute`).

    Returns ``{panel: DataFrame}``: latency points, requests by minute and
    method, method counts, top URLs, error distribution and the newest rows.
    Callers that evaluate several panels should persist ``minute_rows`` first
    and unpersist it afterwards, so the minute is read once.
    """
    rows = minute_rows.drop("time_minute") if "time_minute" in minute_rows.columns else minute_rows
    newest = ranking.most_recent(rows, recent).withColumn("time_minute", floor_minute(F.col("time")))
    return {
        LATENCY_POINTS_PANEL: traffic.latency_points(rows),
        REQUESTS_PANEL: traffic.requests_by_minute_method(rows),
        METHODS_PANEL: traffic.method_counts(rows),
        URLS_PANEL: traffic.top_urls(rows, top_k),
        ERRORS_PANEL: traffic.error_distribution(rows),
        RECENT_PANEL: newest,
    }


def stack_live_charts(panels: dict[str, DataFrame]) -> DataFrame:
    """The five chart panels of :func:`live_panels` as ``(panel, time, time_minute, label, value)`` rows.

    The table panel (newest rows) keeps its own shape and is not stacked.
    """

    def shaped(panel, time, minute, label, value):
        return panels[panel].select(
            F.lit(panel).alias("panel"),
            time.cast("timestamp").alias("time"),
            minute.cast("timestamp").alias("time_minute"),
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
        )

    none = F.lit(None)
    return (
        shaped(LATENCY_POINTS_PANEL, F.col("time"), none, none, F.col("latency"))
        .unionByName(shaped(REQUESTS_PANEL, none, F.col("time_minute"), F.col("method"), F.col("count")))
        .unionByName(shaped(METHODS_PANEL, none, none, F.col("method"), F.col("count")))
        .unionByName(shaped(URLS_PANEL, none, none, F.col("url"), F.col("count")))
        .unionByName(shaped(ERRORS_PANEL, none, none, F.col("response"), F.col("count")))
    )
