"""Bronze landing: typed hinted columns, rescued values and lineage.

A landed row keeps every business column.  Hinted columns are parsed (see
``ledgerline.functions.parse``); a non-blank value that fails its type becomes
NULL and its raw, untrimmed text is kept in ``_rescued_data`` - a compact JSON
object from column name to text, keys in column order, NULL when nothing
failed.  Unhinted columns stay text, unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.feeds import VALID_OPERATIONS, ChangeFeed, Feed
from ledgerline.functions.parse import failed_parse, parse_as
from ledgerline.functions.text import strip
from ledgerline.runtime import RunInfo

LINEAGE_COLUMNS = ["file_name", "file_modification_time", "ingestion_timestamp", "ingestion_date", "pipeline_run_id"]


def rescued_json(raw: dict[str, Column], failed: dict[str, Column]) -> Column:
    """JSON object of the raw text of every failed column, or NULL if none failed."""
    if not failed:
        return F.lit(None).cast("string")
    fields = [F.when(failed[c], raw[c]).alias(c) for c in failed]
    doc = F.to_json(F.struct(*fields))
    any_failed = F.lit(False)
    for c in failed:
        any_failed = any_failed | failed[c]
    return F.when(any_failed, doc)


def lineage(run: RunInfo) -> list[Column]:
    """The five lineage columns; file time is the landing time of the file."""
    clock = F.lit(run.clock).cast("timestamp")
    return [
        F.col("file_name"),
        F.col("landed_at").alias("file_modification_time"),
        clock.alias("ingestion_timestamp"),
        F.to_date(clock).alias("ingestion_date"),
        F.lit(run.run_id).alias("pipeline_run_id"),
    ]


def land_feed(raw: DataFrame, feed: Feed, run: RunInfo, extra: list[str] | None = None) -> DataFrame:
    """Land one feed: one row per raw row, repeats included.

    ``extra`` names columns beyond the feed's own (a widened table); they stay text.
    """
    parsed = {c: parse_as(F.col(c), t) for c, t in feed.hints.items()}
    failed = {c: failed_parse(F.col(c), parsed[c]) for c in feed.hints}
    cols = [parsed[c].alias(c) if c in parsed else F.col(c) for c in feed.columns]
    cols += [F.col(c) for c in (extra or []) if c not in feed.columns]
    rescued = rescued_json({c: F.col(c) for c in feed.hints}, failed).alias("_rescued_data")
    return raw.select(*cols, rescued, *lineage(run))


def entity_of(c: str = "entity") -> Column:
    return F.lower(strip(c))


def land_changes(raw: DataFrame, feed: ChangeFeed, run: RunInfo) -> DataFrame:
    """Land one entity's change events from the shared change feed.

    Keeps rows whose trimmed, lower-cased ``entity`` is the feed's entity;
    trims the id and code columns, trims and lower-cases ``entity``,
    ``operation`` (and the customer ``attribute``).  Unknown operations are
    kept; blanks stay blank.
    """
    def shaped(c: str) -> Column:
        if c in feed.lowered:
            return F.lower(strip(c)).alias(c)
        if c in feed.trimmed:
            return strip(c).alias(c)
        return F.col(c)

    return (raw.where(entity_of() == F.lit(feed.entity))
               .select(*[shaped(c) for c in feed.columns], F.lit(None).cast("string").alias("_rescued_data"),
                       *lineage(run)))


def change_landing_rules(feed: ChangeFeed) -> list[tuple[str, Column]]:
    """Warnings counted when change events land."""
    return [
        ("event_id_not_null", F.col("event_id").isNotNull()),
        (f"{feed.key}_not_null", F.col(feed.key).isNotNull()),
        ("operation_valid", F.col("operation").isin(VALID_OPERATIONS)),
    ]


def feed_landing_rules(feed: Feed) -> list[tuple[str, Column]]:
    return [(f"{c}_not_null", F.col(c).isNotNull()) for c in feed.required]


def rescued_counts(raw: DataFrame, feed: Feed) -> DataFrame:
    """Per hinted column, the number of raw rows whose value failed its type."""
    counts = [F.count_if(failed_parse(F.col(c), parse_as(F.col(c), t))).alias(c) for c, t in feed.hints.items()]
    totals = raw.agg(*counts)
    pairs = ", ".join(f"'{c}', `{c}`" for c in feed.hints)
    return totals.select(
        F.lit(feed.table).alias("feed"),
        F.expr(f"stack({len(feed.hints)}, {pairs}) as (column_name, rescued_rows)"),
    ).select("feed", "column_name", F.col("rescued_rows").cast("bigint"))


def unland(landed: DataFrame, feed: Feed) -> DataFrame:
    """The raw text rows a landed table came from (business columns, ``file_name``, ``landed_at``).

    A value that failed its type is restored from ``_rescued_data``; a parsed
    value becomes its canonical text, which parses back to the same value.
    """
    def raw(c: str) -> Column:
        text = F.col(c).cast("string")
        if c in feed.hints:
            return F.coalesce(F.get_json_object(F.col("_rescued_data"), f"$.{c}"), text).alias(c)
        return text.alias(c)
    landed_at = "landed_at" if "landed_at" in landed.columns else "file_modification_time"
    return landed.select(*[raw(c) for c in feed.columns], "file_name", F.col(landed_at).alias("landed_at"))
