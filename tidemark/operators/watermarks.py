"""Watermark state: the last fully landed day of every ``(source, table_name)``.

State is append-only, one folder per table, each commit a row in a small JSON
file written without a Spark job. The current watermark of a table is the greatest committed date, so a
watermark never moves backwards and two tables committing at the same time
never overwrite each other's entries.

A daily run adds one commit file per table and day, so after years a read
would open thousands of tiny files. ``StateStore.compact`` folds the state
into a snapshot (one row per table) under ``root/_snapshots/``; reads then
take the latest snapshot plus only the commit files modified after it (the
file source's ``modifiedAfter`` filter, applied while listing). The tail
starts a margin before the snapshot was taken, so commits written during
compaction or under a skewed clock are read twice rather than missed, which
the greatest-date fold makes harmless. Commit files are never removed.

The per-source JSON document ``{source: {table: {"last_processed_date":
"yyyy-MM-dd"}}}`` is an exchange format: ``import_documents`` and
``current_from_documents`` read saved versions of it, ``export_documents``
states the watermarks in that shape. ``take_over`` starts a store from the
documents below a folder and ``write_documents`` publishes them there.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.strict_json import from_strict_json
from tidemark.functions.dates import as_date
from tidemark.sources.files import read_text, write_text

KEYS = ["source", "table_name"]

STATE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("last_processed_date", T.DateType()),
])

_COMMIT_SCHEMA = T.StructType(STATE_SCHEMA.fields + [T.StructField("committed_at", T.TimestampType())])

SNAPSHOTS = "_snapshots"
# Each snapshot folder is named for the instant (epoch milliseconds) its tail of commits starts.
_SNAPSHOT_SCHEMA = T.StructType(STATE_SCHEMA.fields + [T.StructField("tail_from_ms", T.LongType())])
TAIL_MARGIN = dt.timedelta(hours=1)

DOCUMENT_SCHEMA = T.MapType(
    T.StringType(),
    T.MapType(T.StringType(), T.StructType([T.StructField("last_processed_date", T.StringType())])),
)


class StateUnreadable(RuntimeError):
    pass


def state_frame(spark: SparkSession, entries) -> DataFrame:
    """State rows from ``(source, table_name, date)`` tuples."""
    rows = [(s, t, as_date(d)) for s, t, d in entries]
    return spark.createDataFrame(rows, STATE_SCHEMA)


class StateStore:
    """Append-only watermark state under ``root/source=<source>/table=<table_name>/``.

    Names are percent-encoded, and the prefixes keep folders visible whose
    names start with ``_``, which Spark would pass over.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, source: str, table_name: str) -> str:
        return f"{self.root}/source={quote(source, safe='')}/table={quote(table_name, safe='')}"

    def _commits(self, path: str | None = None, after_ms: int | None = None) -> DataFrame:
        """Commit rows under ``path`` (default: every table), only files modified after ``after_ms``."""
        reader = self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true")
        if after_ms is not None:
            since = dt.datetime.fromtimestamp(after_ms // 1000, dt.timezone.utc)
            reader = reader.option("timeZone", "UTC").option("modifiedAfter", since.strftime("%Y-%m-%dT%H:%M:%S"))
        try:
            return reader.json(path or self.root)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def _snapshot(self) -> tuple[DataFrame | None, int | None]:
        """Rows of the latest snapshot and the start of its commit tail, or ``(None, None)``."""
        try:
            snaps = self.spark.read.schema(_SNAPSHOT_SCHEMA).parquet(f"{self.root}/{SNAPSHOTS}")
            tail_from = snaps.agg(F.max("tail_from_ms")).first()[0]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None, None
            raise
        if tail_from is None:
            return None, None
        return snaps.where(F.col("tail_from_ms") == tail_from).select(*STATE_SCHEMA.names), tail_from

    def state_rows(self, path: str | None = None) -> DataFrame:
        """Snapshot rows plus the commits after it: every row that can hold a current date."""
        snap, tail_from = self._snapshot()
        commits = self._commits(path, tail_from).select(*STATE_SCHEMA.names)
        return commits if snap is None else commits.unionByName(snap)

    def read(self) -> DataFrame:
        """Current state: one row per table with its greatest committed date."""
        return self.state_rows().groupBy(*KEYS).agg(F.max("last_processed_date").alias("last_processed_date"))

    def history(self) -> DataFrame:
        """Every commit of every table: source, table_name, last_processed_date, committed_at."""
        return self._commits()

    def current(self, source: str, table_name: str) -> dt.date | None:
        rows = (self.state_rows(self._path(source, table_name))
                .where((F.col("source") == source) & (F.col("table_name") == table_name))
                .agg(F.max("last_processed_date")).collect())
        return rows[0][0] if rows else None

    def compact(self, margin: dt.timedelta = TAIL_MARGIN) -> DataFrame:
        """Fold the current state into a new snapshot and return its rows.

        Later reads open the snapshot and only the commit files modified after
        ``margin`` before this call started, so the files a read opens stay
        bounded however long the state has been committing. Compaction itself
        reads the previous snapshot and its tail only. ``margin`` should cover
        the clock difference between this driver and the storage, and any
        commit still being written; a larger margin costs only re-reading.
        """
        started = dt.datetime.now(dt.timezone.utc)
        tail_from = int((started - margin).timestamp()) * 1000
        path = f"{self.root}/{SNAPSHOTS}/tail_from_ms={tail_from}"
        self.read().coalesce(1).write.mode("append").parquet(path)
        return (self.spark.read.schema(STATE_SCHEMA).parquet(path)
                .groupBy(*KEYS).agg(F.max("last_processed_date").alias("last_processed_date")))

    def commit(self, entries) -> None:
        """Append ``(source, table_name, date)`` entries, one file each."""
        for source, table_name, day in entries:
            if day is not None:
                self.commit_days(source, table_name, [day])

    def commit_days(self, source: str, table_name: str, days) -> None:
        """Append several dates of one table, in order, as one file with a row for each."""
        lines = []
        for day in days:
            now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
            lines.append(json.dumps({"source": source, "table_name": table_name,
                                     "last_processed_date": as_date(day).isoformat(), "committed_at": now}) + "\n")
        write_text(self.spark, f"{self._path(source, table_name)}/{uuid.uuid4().hex}.json", "".join(lines))

    def commit_frame(self, state: DataFrame) -> None:
        """Append every row of a state frame (small control data)."""
        self.commit([(r[0], r[1], r[2]) for r in state.select(*KEYS, "last_processed_date").collect()])


def import_documents(docs: DataFrame) -> DataFrame:
    """Every saved document version as rows, quarantining versions that are not valid JSON.

    Output: version_id, object_key, written_at, source, table_name,
    last_processed_date, parsed. An unparseable body gives one row with null
    source, table and date and ``parsed = false``. Reading writes nothing.
    """
    parsed = docs.select(
        "version_id", "object_key", "written_at",
        from_strict_json(F.col("body"), DOCUMENT_SCHEMA).alias("doc"),
    )
    ok = parsed.where(F.col("doc").isNotNull()).select(
        "version_id", "object_key", "written_at",
        F.explode("doc").alias("source", "tables"),
    ).select(
        "version_id", "object_key", "written_at", "source",
        F.explode("tables").alias("table_name", "entry"),
    ).select(
        "version_id", "object_key", "written_at", "source", "table_name",
        F.try_to_date(F.col("entry.last_processed_date")).alias("last_processed_date"),
        F.lit(True).alias("parsed"),
    )
    bad = parsed.where(F.col("doc").isNull()).select(
        "version_id", "object_key", "written_at",
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("date").alias("last_processed_date"),
        F.lit(False).alias("parsed"),
    )
    return ok.unionByName(bad)


def latest_documents(docs: DataFrame) -> DataFrame:
    """The latest version of each document key (greatest ``written_at``, then ``version_id``).

    An ordinary aggregate: each task keeps one candidate per key before the
    shuffle, however many versions a key has.
    """
    cols = docs.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (docs.groupBy("object_key")
            .agg(F.max_by(packed, F.struct("written_at", "version_id")).alias("_doc"))
            .select(*[F.col("_doc").getField(c).alias(c) for c in cols]))


def current_from_documents(docs: DataFrame, check: bool = True) -> DataFrame:
    """Current state from saved document versions.

    Raises ``StateUnreadable`` when the latest version of a key is not valid
    JSON, rather than treating that state as missing. A null date stays null
    and a future date is kept as written.
    """
    rows = import_documents(latest_documents(docs))
    if check:
        broken = rows.where(~F.col("parsed")).select("object_key").collect()
        if broken:
            raise StateUnreadable(f"latest state document cannot be parsed: {[r[0] for r in broken]}")
    return rows.where("parsed").select(*KEYS, "last_processed_date")


DOCUMENT_KEY = "%s/%s_last_processed_dates.json"


def document_key(source: F.Column) -> F.Column:
    return F.format_string(DOCUMENT_KEY, source, source)


def export_documents(state: DataFrame) -> DataFrame:
    """One JSON document per source holding every table of that source.

    Output: source, object_key, doc. A null date is written as JSON null.
    """
    entry = F.struct(
        F.col("table_name").alias("key"),
        F.struct(F.date_format("last_processed_date", "yyyy-MM-dd").alias("last_processed_date")).alias("value"),
    )
    grouped = state.groupBy("source").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("tables")
    )
    return grouped.select(
        "source",
        document_key(F.col("source")).alias("object_key"),
        F.to_json(F.create_map(F.col("source"), F.col("tables")), {"ignoreNullFields": "false"}).alias("doc"),
    )


def write_documents(documents: DataFrame, root: str) -> None:
    """Write each source's document to its key below ``root``; those of other sources stay as they are."""
    for key, doc in documents.select("object_key", "doc").collect():
        write_text(documents.sparkSession, f"{root.rstrip('/')}/{key}", doc)


def publish(store: StateStore, root: str, sources) -> None:
    """Write the store's dates into the sources' documents below ``root``.

    Entries of other tables, and tables without a date, stay as the documents
    have them; a date never moves backwards.
    """
    documents = document_state(store.spark, root, sources)
    current = store.read().where(F.col("source").isin(list(sources)))
    write_documents(export_documents(advance(documents, current)), root)


def document_state(spark: SparkSession, root: str, sources) -> DataFrame:
    """State rows of the sources' documents below ``root``.

    Raises ``StateUnreadable`` when a document is not valid JSON, so that a
    damaged one never looks like a table that was not loaded yet.
    """
    return current_from_documents(read_documents(spark, root, sources).select(
        F.lit("current").alias("version_id"), "object_key", F.current_timestamp().alias("written_at"), F.col("doc").alias("body")))


def read_documents(spark: SparkSession, root: str, sources) -> DataFrame:
    """The documents that these sources have below ``root``: source, object_key, doc."""
    keys = [(source, DOCUMENT_KEY % (source, source)) for source in sources]
    found = [(source, key, read_text(spark, f"{root.rstrip('/')}/{key}")) for source, key in keys]
    return spark.createDataFrame([f for f in found if f[2] is not None], "source string, object_key string, doc string")


def take_over(store: StateStore, root: str, sources) -> None:
    """Commit the dates of the sources' documents below ``root`` that are later than the store's own."""
    known = store.read().withColumnRenamed("last_processed_date", "known")
    later = F.col("known").isNull() | (F.col("last_processed_date") > F.col("known"))
    store.commit_frame(document_state(store.spark, root, sources).join(known, KEYS, "left").where(later))


def min_cursor_dates(frames) -> DataFrame:
    """``(source, table_name, min_date)`` per table from ``(TableSpec, DataFrame)`` pairs.

    Each table contributes one global ``min`` aggregate: partial minima are
    computed on every executor and only one value per table reaches the final
    step. A table without non-null cursors gets a null ``min_date``.
    """
    parts = []
    for spec, df in frames:
        parts.append(df.agg(F.to_date(F.min(spec.cursor)).alias("min_date")).select(
            F.lit(spec.source).alias("source"), F.lit(spec.table_name).alias("table_name"), "min_date"))
    if not parts:
        raise ValueError("no tables given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bootstrap(min_dates: DataFrame) -> DataFrame:
    """Seed each table at its earliest cursor date minus one day; tables without one get no row."""
    return min_dates.where(F.col("min_date").isNotNull()).select(
        *KEYS, F.date_sub("min_date", 1).alias("last_processed_date")
    )


def missing_tables(configured: DataFrame, state: DataFrame) -> DataFrame:
    """Configured ``(source, table_name)`` pairs without a state entry (exact names)."""
    return configured.select(*KEYS).distinct().join(state.select(*KEYS), KEYS, "left_anti")


def register_new(state: DataFrame, seeds: DataFrame) -> DataFrame:
    """State plus seeds for tables not yet in it; existing entries, even of removed tables, stay."""
    return state.select(*KEYS, "last_processed_date").unionByName(
        seeds.join(state.select(*KEYS), KEYS, "left_anti").select(*KEYS, "last_processed_date")
    )


def seed_fixed(state: DataFrame, configured: DataFrame) -> DataFrame:
    """Start tables without state from their source's ``historic_date`` minus one day.

    ``configured`` has source, table_name and historic_date.
    """
    seeds = configured.where(F.col("historic_date").isNotNull()).select(
        *KEYS, F.date_sub("historic_date", 1).alias("last_processed_date"))
    return register_new(state, seeds)


def advance(state: DataFrame, finished: DataFrame) -> DataFrame:
    """Upsert finished dates: keep the later date where both exist, never move backwards.

    A null date counts as absent.
    """
    s = state.select(*KEYS, F.col("last_processed_date").alias("_old"))
    f = finished.groupBy(*KEYS).agg(F.max("last_processed_date").alias("_new"))
    return s.join(f, KEYS, "full").select(
        *KEYS,
        F.greatest("_old", "_new").alias("last_processed_date"),
    )
