"""Table providers: how a job resolves a relation name to a DataFrame.

An extract needs two things from a source: the relation as a DataFrame (for
cursor-mode range scans, where Spark pushes the range into the scan) and a way
to run day query text as written (template mode). Three providers exist:

* ``FolderTables``: one Parquet dataset per relation, ``<root>/<name>.parquet``;
* ``FrameTables``: relations handed over as DataFrames by the caller;
* ``JdbcTables``: a database reached through one of the JDBC dialects.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import as_date
from tidemark.sources import jdbc
from tidemark.sources.config import SourceSpec

# How Oracle writes a bound of a day, which Spark's to_date does not read.
_ORACLE_BOUND_RE = re.compile(r"to_date\s*\(\s*('[^']*')\s*,\s*'YYYY-MM-DD HH24:MI:SS'\s*\)", re.IGNORECASE)
_IDENT_RE = re.compile(r"\b(?:from|join)\s+([A-Za-z_][\w]*)", re.IGNORECASE)


class Tables:
    """Base provider: ``table(name)`` and ``sql(text)``."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def sql(self, text: str) -> DataFrame:
        """Run Spark SQL text whose FROM/JOIN names are this provider's relations; Oracle's day bounds are understood."""
        text = _ORACLE_BOUND_RE.sub(r"TIMESTAMP_NTZ \1", text)
        for name in sorted(set(_IDENT_RE.findall(text))):
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(text)

    def min_cursor(self, relation: str, cursor: str):
        """The smallest non-null cursor value of a relation, or None."""
        return self.table(relation).agg(F.min(cursor)).first()[0]

    def scan(self, relation: str, cursor: str, first, last) -> DataFrame:
        """The relation, read for a cursor range of days.

        The caller applies the exact day filter; a provider may use the range to
        split the read into parallel partitions.
        """
        return self.table(relation)


class FrameTables(Tables):
    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self.frames = dict(frames)

    def table(self, name: str) -> DataFrame:
        try:
            return self.frames[name]
        except KeyError:
            raise KeyError(f"no relation named {name!r}") from None


class FolderTables(Tables):
    """Relations stored as ``<root>/<name>.parquet``, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")


class JdbcTables(Tables):
    """A database source; credentials are supplied by the caller."""

    def __init__(self, spark: SparkSession, source: SourceSpec, user: str | None = None,
                 password: str | None = None, options: dict[str, str] | None = None,
                 max_partitions: int = 64, trust_server_certificate: bool = False):
        self.spark = spark
        self.source = source
        self.options = jdbc.connection_options(source, user, password, trust_server_certificate)
        self.options.update(options or {})
        self.max_partitions = max_partitions

    def table(self, name: str, predicates: list[str] | None = None) -> DataFrame:
        return jdbc.read_relation(self.spark, self.options, name, predicates)

    def sql(self, text: str) -> DataFrame:
        return jdbc.read_query(self.spark, self.options, text)

    def min_cursor(self, relation, cursor):
        """Computed by the database: Spark's JDBC reader does not push aggregates down."""
        return self.sql(f"SELECT MIN({cursor}) AS MIN_CURSOR FROM {relation}").first()[0]

    def scan(self, relation, cursor, first, last):
        dialect = jdbc.dialect(self.source.database_type)
        rows = self.sql(jdbc.day_rows_query(dialect, relation, cursor, first, last)).collect() if last > first else []
        preds = jdbc.day_predicates(dialect, cursor, first, last, self.max_partitions, {as_date(r[0]): int(r[1]) for r in rows})
        return self.table(relation, preds)
