"""Slowly changing dimension, Type 2, from change events.

Semantics: per key, events are ordered by their sequence whatever order they
arrived in; at equal sequence only the event with the greatest event id
counts.  An insert or update opens a version ``[sequence, next counted
sequence)`` (``__END_AT`` NULL when none follows) carrying the event's
after-image; a delete closes the open version and adds no row; a later insert
reopens the key.  An update that changes nothing still opens a version.

Built from aggregations and a bucketed ``lead`` (see ``neighbours``), so a
key with very many events is never sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.neighbours import with_neighbour

START = "__START_AT"
END = "__END_AT"


def counted_events(events: DataFrame, key: str, sequence: str, event_id: str) -> DataFrame:
    """One event per (key, sequence): the one with the greatest event id."""
    rest = [c for c in events.columns if c not in (key, sequence, event_id)]
    best = F.max(F.struct(F.col(event_id), *[F.col(c) for c in rest])).alias("_e")
    return (events.groupBy(key, sequence).agg(best)
                  .select(key, sequence, *[F.col(f"_e.{c}").alias(c) for c in [event_id] + rest]))


def scd2(events: DataFrame, key: str, sequence: str, event_id: str, operation: str, columns: list[str],
         bucket: Column, keep: list[str] | None = None) -> DataFrame:
    """Versions ``columns + [__START_AT, __END_AT] + keep`` from after-image events.

    ``bucket`` is a coarse, non-decreasing function of the sequence (a day).
    Events with a NULL key or sequence must be removed beforehand.
    """
    keep = keep or []
    counted = counted_events(events.select(key, sequence, event_id, operation, *[c for c in columns + keep if c != key]),
                             key, sequence, event_id)
    with_next = with_neighbour(counted, [key], [sequence], bucket, [sequence], "_next_", "next")
    versions = with_next.where(F.col(operation).isin("insert", "update"))
    return versions.select(*[F.col(c) for c in columns],
                           F.col(sequence).alias(START), F.col(f"_next_{sequence}").alias(END),
                           *[F.col(c) for c in keep])


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions (``__END_AT`` is NULL): the current row of every live key."""
    return history.where(F.col(END).isNull())
