"""How customers reach the business: journeys across systems, simultaneous calls, and callers nobody called back.

All three look along a customer's, queue's or caller's time line. None of them
sends a whole time line to one task: rows are first added up per stretch of
time, or scanned in stretches with what came before carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import ordered


def tidy(name: str) -> Column:
    """A label in lower case without spaces around it."""
    return F.lower(F.trim(F.col(name)))


def digits(name: str) -> Column:
    """The digits 0-9 of a phone number in order; null if there are none."""
    return F.nullif(F.regexp_replace(F.col(name), "[^0-9]", ""), F.lit(""))


def journeys(contacts: DataFrame, key: str, start: str, kind: str, kinds: dict[str, str], gap_days: int = 7) -> DataFrame:
    """Group the contacts of each ``key`` into journeys, which end when ``gap_days`` pass without a contact.

    ``kinds`` maps values of ``kind`` to the columns that count them. Output:
    the key, journey_no from 1, started_at, ended_at and those counts. Contacts
    without a key or start are left out.

    Two contacts within the same ``gap_days`` of the calendar always share a
    journey, so each such stretch is added up before anything is shuffled, and
    only one row a stretch is put in order.
    """
    counts = [F.count(F.when(F.col(kind) == value, 1)).alias(name) for value, name in kinds.items()]
    stretch = F.floor(F.unix_date(F.to_date(start)) / F.lit(gap_days)).alias("_stretch")
    stretches = contacts.where(F.col(key).isNotNull() & F.col(start).isNotNull()).groupBy(key, stretch).agg(
        F.min(start).alias("started_at"), F.max(start).alias("ended_at"), *counts)
    in_order = Window.partitionBy(key).orderBy("_stretch")
    rested = F.col("started_at") > F.lag("ended_at").over(in_order) + F.make_dt_interval(days=F.lit(gap_days))
    numbered = stretches.withColumn("_new", F.coalesce(rested, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("journey_no", F.sum("_new").over(in_order).cast("int"))
    return numbered.groupBy(key, "journey_no").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in kinds.values()])


def peak_load(calls: DataFrame, queue: str, start: str, end: str, range_minutes: int = 60) -> DataFrame:
    """``call_date``, ``queue``, ``peak_calls`` and ``peak_at``: the most calls in progress when a call starts.

    A call is in progress from ``start`` until before ``end``; calls that end
    no later than they start, or lack a time, are left out. Starts and ends at
    one instant are added up first, so the running total has one row for each.
    """
    ends = [F.struct(F.col(time).alias("t"), F.lit(change).alias("change")) for time, change in ((start, 1), (end, -1))]
    events = calls.where(F.col(end) > F.col(start)).select(F.col(queue).alias("queue"), F.explode(F.array(*ends)).alias("e"))
    instants = events.groupBy("queue", "e.t").agg(F.sum("e.change").alias("change"), F.max("e.change").alias("kind"))
    load = ordered.running_sum_by_key(instants, "queue", ["t"], "change", ordered.minute_ranges(F.col("t"), range_minutes), "load")
    return load.where("kind = 1").groupBy(F.to_date("t").alias("call_date"), "queue").agg(
        F.max("load").alias("peak_calls"), F.min_by("t", F.struct(-F.col("load"), F.col("t"))).alias("peak_at"))


def lost_calls(calls: DataFrame, hours: int = 24, range_minutes: int = 1440) -> DataFrame:
    """Abandoned calls whose caller no agent spoke to within ``hours`` afterwards, in either direction.

    ``calls`` has one row a call: call_id, caller_number, call_status,
    agent_id, created_at and dept_id. Calls without digits in their number or
    without a start are ignored. Each phone's calls are read backwards in time,
    so that the last answered call seen is the next one after an abandoned call.
    """
    backwards = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("created_at"))
    # Of calls at the same instant, abandoned ones come first: an answer must be later.
    roles = F.array_compact(F.array(F.when(tidy("call_status") == "abandoned", 0), F.when(F.col("agent_id").isNotNull(), 1)))
    rows = calls.select("call_id", digits("caller_number").alias("phone"), F.col("created_at").alias("called_at"), "dept_id",
                        backwards.alias("_t"), F.explode(roles).alias("_role")).where("phone IS NOT NULL AND _t IS NOT NULL")
    rows = rows.withColumn("_answer", F.when(F.col("_role") == 1, F.col("_t")))
    span = ordered.fixed_ranges(F.col("_t"), range_minutes * 60_000_000)
    seen = ordered.running_max_by_key(rows, "phone", ["_t", "_role"], "_answer", span, "_next")
    answered = F.coalesce(F.col("_t") - F.col("_next") <= hours * 3_600_000_000, F.lit(False))
    return seen.where((F.col("_role") == 0) & ~answered).select("call_id", "phone", "called_at", "dept_id")
