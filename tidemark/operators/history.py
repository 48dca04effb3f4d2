"""Change history of mutable tables: snapshots, merges, intervals and audits.

A mutable source table sliced by modification time lands one copy of a row
per day it changed. These operators turn such change logs back into state:
the latest version per key as of an instant, validity intervals, and the
versions a daily snapshot extract could never see.

Latest-per-key is computed with ``max_by`` over a struct of the row, an
ordinary aggregate: each executor keeps one candidate per key before the
shuffle, so only one row per key and partition crosses the network.
Scans in time or sequence order per key (intervals, visibility) run per key
and range of the ordering value, so no key is ever handled by one task alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import dates
from tidemark.operators import ordered


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the highest ``version`` (all columns kept)."""
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.max_by(packed, F.col(version)).alias("_row"))
            .select(*[F.col("_row").getField(c).alias(c) for c in cols]))


def state_as_of(df: DataFrame, key: str, version: str, time_col: str, instant) -> DataFrame:
    """The table as of ``instant``: per key, the highest version among rows with ``time_col < instant``."""
    dtype = df.schema[time_col].dataType
    bound = dates.instant(instant, dtype)
    return latest_per_key(df.where(F.col(time_col) < bound), key, version)


def merge_latest(current: DataFrame, changes: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``changes`` into ``current``: a row replaces its key's row when its version is higher.

    New keys are inserted; equal or lower versions and repeated deliveries
    change nothing. The result does not depend on the order of the changes.
    """
    marked = current.withColumn("_incoming", F.lit(0)).unionByName(
        changes.select(*current.columns).withColumn("_incoming", F.lit(1)))
    cols = current.columns
    packed = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col(version), -F.col("_incoming"))
    return (marked.groupBy(key).agg(F.max_by(packed, order).alias("_row"))
            .select(*[F.col("_row").getField(c).alias(c) for c in cols]))


def validity_intervals(df: DataFrame, key: str, seq: str, time_col: str, value_col: str,
                       seqs_per_range: int = 1 << 16) -> DataFrame:
    """Each change valid from its time until the next change of the same key.

    Rows with a null time are ignored and exact repeats count once. Output:
    key, seq, value, valid_from, valid_to (null for the latest change).

    ``seq`` is integral; a key's changes are ordered in ranges of
    ``seqs_per_range`` sequence numbers, so one task holds at most that many
    changes of a key however many the key has.
    """
    # Copies collapse in a map-side partial aggregate before any shuffle, so a
    # row repeated many times never lands whole in one task.
    timed = df.where(F.col(time_col).isNotNull()).select(key, seq, value_col, time_col)
    changes = timed.dropDuplicates([key, seq])
    ranges = ordered.fixed_ranges(F.col(seq), seqs_per_range)
    nexts = ordered.lead_by_key(changes, key, [seq], time_col, ranges, "valid_to", with_copies=timed)
    return nexts.select(key, seq, value_col, F.col(time_col).alias("valid_from"), "valid_to")


def latest_flagged(df: DataFrame, key: str, seq: str, flag: str, keep: list[str]) -> DataFrame:
    """Keys whose latest row (highest ``seq``) has ``flag`` true, with selected columns."""
    packed = F.struct(F.col(flag).alias("_flag"), *[F.col(c) for c in keep])
    last = df.groupBy(key).agg(F.max_by(packed, F.col(seq)).alias("_row"))
    return last.where(F.col("_row._flag")).select(key, *[F.col("_row").getField(c).alias(c) for c in keep])


def missed_versions(df: DataFrame, key: str, version: str, cursor: str, arrived: str,
                    load_hour: int = 9, range_minutes: int = 60) -> DataFrame:
    """Versions a daily snapshot extract never lands.

    Day ``d`` is read at ``R = d + 1 day + load_hour`` from the table as then
    visible: per key, the highest version among rows with ``arrived < R``. A
    version with a cursor is landed iff it is that visible version at ``R`` of
    its own cursor day. Unlanded versions get ``reason = 'superseded'`` when a
    higher version was visible at ``R``, else ``'not_visible'``.

    The visible version at each read time is an as-of lookup done with one
    window per key over arrivals and reads in time order (reads sort before
    arrivals at the same instant, since visibility is strict), so no pairs of
    versions are ever formed. The scan runs per key and ``range_minutes`` span
    of time, with the maximum carried across spans, so a key with very many
    versions is spread over many tasks.
    """
    vtype = df.schema[version].dataType
    read_at = (F.to_timestamp_ntz(F.date_add(F.to_date(cursor), 1))
               + F.make_interval(hours=F.lit(load_hour)))
    arrival = F.struct(
        F.col(arrived).cast("timestamp_ntz").alias("_t"), F.lit(1).alias("_kind"),
        F.col(version).alias("_arrived_version"), F.lit(None).cast(vtype).alias("_probe"),
        F.lit(None).cast(T.TimestampNTZType()).alias("_cursor"))
    probe = F.struct(
        read_at.alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast(vtype).alias("_arrived_version"), F.col(version).alias("_probe"),
        F.col(cursor).cast("timestamp_ntz").alias("_cursor"))
    # Exact copies collapse first in a map-side partial aggregate, so a row
    # repeated many times never reaches the per-key window whole. Each
    # remaining version then yields an arrival and (with a cursor) a read probe.
    def events(rows: DataFrame) -> DataFrame:
        return (rows.select(key, F.explode(F.array(arrival, probe)).alias("_e"))
                .select(key, "_e.*").where(F.col("_t").isNotNull()))

    copies = df.select(key, version, cursor, arrived)
    seen = ordered.running_max_by_key(events(copies.distinct()), key, ["_t", "_kind"], "_arrived_version",
                                      ordered.minute_ranges(F.col("_t"), range_minutes), "_visible",
                                      with_copies=events(copies))
    checked = seen.where(F.col("_kind") == 0).select(
        key, F.col("_probe").alias(version), F.col("_cursor").alias(cursor), "_visible")
    missed = checked.where(F.col("_visible").isNull() | (F.col("_visible") != F.col(version)))
    return missed.select(
        key, version, cursor,
        F.when(F.col("_visible") > F.col(version), "superseded").otherwise("not_visible").alias("reason"),
    ).distinct()


def last_before(rows: DataFrame, events: DataFrame, key: str, time_col: str, event_time: str, values: list[str],
                range_minutes: int = 1440) -> DataFrame:
    """Add to each row the time and ``values`` of the latest event of the same ``key`` at or before its time.

    The new columns are null where there is no such event, or where the row has
    no key or no time. Among events at the same time the one with the greatest
    values, compared in order, is taken. Both tables are merged in time order
    per key and ``range_minutes`` span, with the last event carried from span to
    span, so no pairs are formed and a key with very many rows is spread over
    many tasks.
    """
    event = F.struct(F.col(event_time).cast("timestamp_ntz").alias(event_time), *values)
    whole = F.struct(*rows.columns)
    kind = events.select(event.alias("_event")).schema["_event"].dataType
    timed = F.col(key).isNotNull() & F.col(time_col).isNotNull()
    merged = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_time).cast("timestamp_ntz").alias("_t"), F.lit(0).alias("_kind"),
        event.alias("_event"), F.lit(None).cast(rows.select(whole.alias("_row")).schema["_row"].dataType).alias("_row"))
    merged = merged.union(rows.where(timed).select(
        F.col(key), F.col(time_col).cast("timestamp_ntz"), F.lit(1), F.lit(None).cast(kind), whole))
    found = ordered.running_max_by_key(merged, "_key", ["_t", "_kind"], "_event",
                                       ordered.minute_ranges(F.col("_t"), range_minutes), "_last").where("_kind = 1")
    found = found.select("_row", "_last").union(rows.where(~timed).select(whole, F.lit(None).cast(kind)))
    return found.select("_row.*", *[F.col("_last").getField(c).alias(c) for c in (event_time, *values)])
