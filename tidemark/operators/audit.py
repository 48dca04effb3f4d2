"""Data-quality and volume audits over source tables and landed lakes.

Every audit is a declarative aggregate or filter: partial aggregation runs on
the executors before any shuffle, so a hot key (one caller holding a tenth of
all rows, say) is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import dates
from tidemark.functions.strict_json import from_strict_json
from tidemark.operators.slices import calendar_frame, days_slice

_NTZ = T.TimestampNTZType()


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cursor_days(named: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``(table_name, cursor)`` rows of several tables, projected to the cursor only."""
    return union_all([
        df.select(F.lit(name).alias("table_name"), F.col(cursor).cast("timestamp_ntz").alias("cursor"))
        for name, (df, cursor) in named.items()
    ])


def table_calendar(spark, names: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Every ``(table_name, extract_date)`` of the given tables and date range."""
    return spark.createDataFrame([(n,) for n in names], "table_name string").select(
        "table_name", F.explode(dates.calendar(first, last)).alias("extract_date"))


def slice_row_counts(df: DataFrame, cursor: str, first, last) -> DataFrame:
    """Rows per day for ``first`` .. ``last``, days without rows included with 0."""
    lo, hi = dates.as_date(first), dates.as_date(last)
    counts = days_slice(df, cursor, lo, hi).groupBy(F.to_date(cursor).alias("extract_date")).count()
    cal = calendar_frame(df.sparkSession, lo, hi)
    return cal.join(counts, "extract_date", "left").select(
        "extract_date", F.coalesce("count", F.lit(0)).cast("bigint").alias("row_count"))


def slice_preview(df: DataFrame, cursor: str, day, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows of one day's slice in a fixed order (a repeatable sample)."""
    d = dates.as_date(day)
    return days_slice(df, cursor, d, d).orderBy(*order_by).limit(n)


def day_size_profile(named: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per cursor day of each table and the day's share of the table's rows."""
    counts = (cursor_days(named).where(F.col("cursor").isNotNull())
              .groupBy("table_name", F.to_date("cursor").alias("extract_date")).count())
    total = F.sum("count").over(Window.partitionBy("table_name"))
    return counts.select("table_name", "extract_date", F.col("count").alias("row_count"),
                         (F.col("count") / total).alias("share"))


def empty_days(named: dict[str, tuple[DataFrame, str]], first, last) -> DataFrame:
    """Days from ``first`` to ``last`` on which a table has no row."""
    lo, hi = dates.as_date(first), dates.as_date(last)
    spark = next(iter(named.values()))[0].sparkSession
    c = F.col("cursor")
    seen = (cursor_days(named)
            .where((c >= dates.instant(lo, _NTZ)) & (c < dates.instant(hi + dt.timedelta(days=1), _NTZ)))
            .select("table_name", F.to_date(c).alias("extract_date")).distinct())
    return table_calendar(spark, list(named), lo, hi).join(seen, ["table_name", "extract_date"], "left_anti")


def last_second_loss(named: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table and day, rows in ``[d 23:59:59, d + 1 day)`` that the legacy bound dropped."""
    c = F.col("cursor")
    return (cursor_days(named).where(c.isNotNull() & dates.in_last_second(c))
            .groupBy("table_name", F.to_date(c).alias("extract_date"))
            .agg(F.count(F.lit(1)).alias("lost_rows")))


def out_of_range_cursors(named: dict[str, tuple[DataFrame, str]], run_date,
                         earliest=dt.date(2000, 1, 1)) -> DataFrame:
    """Cursor values outside ``[earliest, run_date + 1 day)``, with their row counts."""
    lo = dates.instant(dates.as_date(earliest), _NTZ)
    hi = dates.instant(dates.as_date(run_date) + dt.timedelta(days=1), _NTZ)
    c = F.col("cursor")
    return (cursor_days(named).where(c.isNotNull() & ((c < lo) | (c >= hi)))
            .groupBy("table_name", c.alias("cursor_value")).agg(F.count(F.lit(1)).alias("row_count")))


def row_json(df: DataFrame) -> F.Column:
    """The whole row as JSON text with nulls written out.

    Timestamps are rendered as their SQL text (``yyyy-MM-dd HH:mm:ss`` with
    the fraction kept to the microsecond), so no precision is lost.
    """
    fields = []
    for f in df.schema.fields:
        col = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            col = col.cast("string")
        fields.append(col.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def row_fingerprint(df: DataFrame) -> F.Column:
    """A 256-bit digest of the whole row; nulls are encoded distinctly from any value."""
    return F.sha2(row_json(df), 256)


def duplicate_rows(named: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Extra copies of exact repeated rows per table and cursor day (null day for null cursors).

    Rows are grouped by a digest of all columns instead of the columns
    themselves, so the shuffle moves a fixed 32-byte key per row rather than
    whole rows with long free text.
    """
    parts = []
    for name, (df, cursor) in named.items():
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.to_date(cursor).alias("extract_date"),
                               row_fingerprint(df).alias("fp")))
    copies = union_all(parts).groupBy("table_name", "extract_date", "fp").count()
    return (copies.where("count > 1").groupBy("table_name", "extract_date")
            .agg(F.sum(F.col("count") - 1).cast("bigint").alias("extra_copies")))


def null_cursor_rows(named: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows no day slice can select: source, table_name, row_key (first column), row_json."""
    parts = []
    for table_name, (source, df, cursor) in named.items():
        first = df.columns[0]
        parts.append(df.where(F.col(cursor).isNull()).select(
            F.lit(source).alias("source"), F.lit(table_name).alias("table_name"),
            F.col(first).cast("bigint").alias("row_key"),
            row_json(df).alias("row_json"),
        ))
    return union_all(parts)


def orphan_references(named: dict[str, DataFrame], reference: DataFrame, key: str) -> DataFrame:
    """Per table, non-null ``key`` values absent from ``reference``, with row counts.

    Rows are first counted per key (a small result), and only those counts are
    anti-joined with the reference keys.
    """
    counts = union_all([
        df.where(F.col(key).isNotNull()).groupBy(F.lit(name).alias("table_name"), F.col(key)).count()
        for name, df in named.items()
    ])
    ref = reference.select(key).where(F.col(key).isNotNull()).distinct()
    return counts.join(ref, key, "left_anti").select("table_name", key, F.col("count").alias("row_count"))


def top_keys_per_day(df: DataFrame, cursor: str, key: str, k: int = 3) -> DataFrame:
    """The ``k`` heaviest keys of each day; ties go to the smaller key."""
    counts = (df.where(F.col(cursor).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.to_date(cursor).alias("extract_date"), F.col(key)).count())
    w = Window.partitionBy("extract_date").orderBy(F.col("count").desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("extract_date", F.col("rank").cast("int"), key, F.col("count").alias("row_count")))


def approx_distinct_per_day(df: DataFrame, cursor: str, key: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``key`` values per day with mergeable HLL sketches.

    ``lg_k = 14`` gives a relative standard error under 1%; small days are
    counted exactly from the sketch's list mode. The sketch passes over empty
    strings, so they are added as one more value.
    """
    return (df.where(F.col(cursor).isNotNull())
            .groupBy(F.to_date(cursor).alias("extract_date"))
            .agg((F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_k))
                  + F.coalesce(F.max((F.col(key).cast("string") == "").cast("int")), F.lit(0))).cast("double").alias("approx")))


def lag_quantiles(df: DataFrame, cursor: str, arrived: str,
                  probabilities=(0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per cursor day: exact row count and approximate quantiles of ``arrived - cursor`` in seconds."""
    lag = F.timestamp_diff("MICROSECOND", F.col(cursor), F.col(arrived)) / 1e6
    q = F.percentile_approx(lag, list(probabilities), accuracy)
    return (df.where(F.col(cursor).isNotNull())
            .groupBy(F.to_date(cursor).alias("extract_date"))
            .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
            .select("extract_date", "row_count",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(("lag_p50", "lag_p95", "lag_p99"))]))


def json_key_profile(df: DataFrame, cursor: str, json_col: str) -> DataFrame:
    """Rows per day carrying each top-level key of a JSON-object column.

    Text that is not a JSON object (null, empty, truncated) is skipped; ``{}``
    parses with no keys.
    """
    whole = from_strict_json(F.col(json_col), T.MapType(T.StringType(), T.StringType()))
    keys = F.when(whole.isNotNull(), F.array_distinct(F.json_object_keys(F.col(json_col))))
    return (df.where(F.col(cursor).isNotNull())
            .select(F.to_date(cursor).alias("extract_date"), F.explode(keys).alias("attr_key"))
            .groupBy("extract_date", "attr_key").agg(F.count(F.lit(1)).alias("rows_with_key")))


def late_rows(df: DataFrame, cursor: str, arrived: str, load_hour: int, keys: list[str]) -> DataFrame:
    """Rows that arrived after the daily run that loaded their day.

    Day ``d`` is loaded at ``d + 1 day + load_hour``; a row is late when it
    arrived at or after that instant. ``lateness_hours`` counts from the run.
    """
    run_at = F.to_timestamp_ntz(F.date_add(F.to_date(cursor), 1)) + F.make_interval(hours=F.lit(load_hour))
    late = df.where(F.col(cursor).isNotNull()).withColumn("_run_at", run_at).where(F.col(arrived) >= F.col("_run_at"))
    hours = F.timestamp_diff("MICROSECOND", F.col("_run_at"), F.col(arrived)) / 3.6e9
    return late.select(*keys, F.to_date(cursor).alias("extract_date"), arrived, hours.alias("lateness_hours"))


def reconcile(lake: DataFrame, source: DataFrame, cursor: str, first, last) -> DataFrame:
    """Per day: rows in the lake, rows now in the source, and how many the lake is missing."""
    lo, hi = dates.as_date(first), dates.as_date(last)
    lake_counts = (lake.where((F.col("extract_date") >= F.lit(lo)) & (F.col("extract_date") <= F.lit(hi)))
                   .groupBy("extract_date").agg(F.count(F.lit(1)).alias("lake_rows")))
    src_counts = (days_slice(source, cursor, lo, hi).groupBy(F.to_date(cursor).alias("extract_date"))
                  .agg(F.count(F.lit(1)).alias("source_rows")))
    cal = calendar_frame(source.sparkSession, lo, hi)
    out = cal.join(lake_counts, "extract_date", "left").join(src_counts, "extract_date", "left")
    lr = F.coalesce("lake_rows", F.lit(0)).cast("bigint")
    sr = F.coalesce("source_rows", F.lit(0)).cast("bigint")
    return out.select("extract_date", lr.alias("lake_rows"), sr.alias("source_rows"), (sr - lr).alias("missing_rows"))


def daily_counts(named: dict[str, tuple[DataFrame, str]], first, last) -> DataFrame:
    """Rows per table and day over a calendar range, zero days included."""
    lo, hi = dates.as_date(first), dates.as_date(last)
    spark = next(iter(named.values()))[0].sparkSession
    c = F.col("cursor")
    counts = (cursor_days(named)
              .where((c >= dates.instant(lo, _NTZ)) & (c < dates.instant(hi + dt.timedelta(days=1), _NTZ)))
              .groupBy("table_name", F.to_date(c).alias("extract_date")).count())
    grid = table_calendar(spark, list(named), lo, hi)
    return grid.join(counts, ["table_name", "extract_date"], "left").select(
        "table_name", "extract_date", F.coalesce("count", F.lit(0)).cast("bigint").alias("row_count"))


def volume_anomalies(counts: DataFrame, weeks: int = 4, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Flag days whose count is far from the same weekday's recent history.

    The baseline of a day is the median of the same weekday over the previous
    ``weeks`` weeks. A day is ``low`` below ``low`` x baseline (an empty day
    with a non-empty baseline always is), ``high`` above ``high`` x baseline,
    else ``normal``; days without enough history are ``unknown``.
    """
    w = (Window.partitionBy("table_name", F.dayofweek("extract_date"))
         .orderBy("extract_date").rowsBetween(-weeks, -1))
    hist = counts.withColumns({
        "baseline": F.percentile_approx("row_count", 0.5).over(w).cast("double"),
        "history_days": F.count(F.lit(1)).over(w),
    })
    ratio = F.when(F.col("baseline") > 0, F.col("row_count") / F.col("baseline"))
    flag = (F.when(F.col("history_days") < weeks, "unknown")
            .when((F.col("baseline") > 0) & (F.col("row_count") < F.col("baseline") * low), "low")
            .when((F.col("baseline") > 0) & (F.col("row_count") > F.col("baseline") * high), "high")
            .when((F.col("baseline") == 0) & (F.col("row_count") > 0), "high")
            .otherwise("normal"))
    return hist.select("table_name", "extract_date", "row_count", "baseline",
                       ratio.alias("ratio"), flag.alias("flag"))


def volume_forecast(counts: DataFrame, run_date, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast rows per table for the ``horizon`` days from ``run_date``.

    Seasonal-naive by weekday: the mean of the same weekday over the last
    ``weeks`` weeks before ``run_date``, scaled by the ratio of the last
    ``weeks`` weeks to the ``weeks`` before them (trend), with the weekday's
    min and max as a range.
    """
    rd = dates.as_date(run_date)
    recent_lo = rd - dt.timedelta(days=7 * weeks)
    prior_lo = rd - dt.timedelta(days=14 * weeks)
    d = F.col("extract_date")
    hist = counts.where((d >= F.lit(prior_lo)) & (d < F.lit(rd)))
    recent = hist.where(d >= F.lit(recent_lo))
    by_weekday = recent.groupBy("table_name", F.dayofweek(d).alias("weekday")).agg(
        F.avg("row_count").alias("mean"), F.min("row_count").alias("low"), F.max("row_count").alias("high"))
    trend = hist.groupBy("table_name").agg(
        F.sum(F.when(d >= F.lit(recent_lo), F.col("row_count"))).alias("recent"),
        F.sum(F.when(d < F.lit(recent_lo), F.col("row_count"))).alias("prior"))
    trend = trend.select("table_name", F.when(F.col("prior") > 0, F.col("recent") / F.col("prior"))
                         .otherwise(F.lit(1.0)).alias("trend"))
    grid = counts.select("table_name").distinct().select(
        "table_name",
        F.explode(dates.calendar(rd, rd + dt.timedelta(days=horizon - 1))).alias("forecast_date"),
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    out = grid.join(by_weekday, ["table_name", "weekday"], "left").join(trend, "table_name", "left")
    return out.select(
        "table_name", "forecast_date",
        F.date_format("forecast_date", "EEEE").alias("weekday_name"),
        F.round(F.coalesce("mean", F.lit(0.0)) * F.coalesce("trend", F.lit(1.0)), 1).alias("forecast_rows"),
        F.coalesce("low", F.lit(0)).cast("bigint").alias("low_rows"),
        F.coalesce("high", F.lit(0)).cast("bigint").alias("high_rows"),
    )


def freshness(state: DataFrame, max_cursors: DataFrame, run_date) -> DataFrame:
    """Per state entry: watermark lag behind ``run_date - 1`` and the newest cursor before run_date."""
    last = F.lit(dates.as_date(run_date) - dt.timedelta(days=1))
    return state.join(max_cursors, ["source", "table_name"], "left").select(
        "source", "table_name", "last_processed_date",
        F.datediff(last, "last_processed_date").cast("int").alias("lag_days"),
        "max_cursor",
    )


def max_cursor_before(named: dict[tuple[str, str], tuple[DataFrame, str]], run_date) -> DataFrame:
    """Greatest cursor before ``run_date`` of each ``(source, table_name)``."""
    hi = dates.instant(dates.as_date(run_date), _NTZ)
    return union_all([
        df.where(F.col(cursor) < hi).agg(F.max(F.col(cursor).cast("timestamp_ntz")).alias("max_cursor"))
        .select(F.lit(s).alias("source"), F.lit(t).alias("table_name"), "max_cursor")
        for (s, t), (df, cursor) in named.items()
    ])



def lake_file_profile(spark, lake: str) -> DataFrame:
    """Per landed day: data files, bytes and rows, to spot days written as many small files.

    File sizes come from the file listing (no data is read); rows come from
    the Parquet footers through an ordinary count of the day partitions.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(lake).select("path", "length"))
    per_file = files.select(
        F.to_date(F.regexp_extract("path", r"extract_date=(\d{4}-\d{2}-\d{2})", 1)).alias("extract_date"),
        "length")
    sizes = per_file.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"),
        F.min("length").cast("bigint").alias("smallest_file"), F.max("length").cast("bigint").alias("largest_file"))
    rows = spark.read.option("basePath", lake).parquet(lake).groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("row_count"))
    return sizes.join(rows, "extract_date", "left").select(
        "extract_date", "files", "bytes", "smallest_file", "largest_file",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
