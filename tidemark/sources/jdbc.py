"""JDBC dialects and readers.

Each supported ``database_type`` maps to a URL pattern, a driver class and the
way a day bound is written in that database's SQL. Credentials come from the
caller (or the environment), never from the config document, and SQL Server
certificate trust is opt-in.

Reads go through Spark's JDBC data source. Filters on the returned DataFrame
(for example a cursor range) are pushed into the database's WHERE clause, and
``predicates`` split one read into parallel partitions, each its own query.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.config import SourceSpec
from tidemark.sources.ranges import pack


@dataclass(frozen=True)
class Dialect:
    name: str
    url_pattern: str
    driver: str
    day_literal_pattern: str
    day_pattern: str = "CAST({column} AS DATE)"

    def url(self, host, port, database, trust_server_certificate: bool = False) -> str:
        return self.url_pattern.format(
            host=host, port=port, database=database,
            trust="true" if trust_server_certificate else "false",
        )

    def day_literal(self, day: dt.date | dt.datetime) -> str:
        if isinstance(day, dt.datetime):
            text = day.strftime("%Y-%m-%d %H:%M:%S")
        else:
            text = f"{day.isoformat()} 00:00:00"
        return self.day_literal_pattern.format(ts=text)


# URL, driver class and timestamp literal of each supported database.
DIALECTS = {
    "mssql": Dialect(
        "mssql",
        "jdbc:sqlserver://{host}:{port};databaseName={database};encrypt=true;trustServerCertificate={trust}",
        "com.microsoft.sqlserver.jdbc.SQLServerDriver",
        "'{ts}'",
    ),
    "postgresql": Dialect(
        "postgresql",
        "jdbc:postgresql://{host}:{port}/{database}",
        "org.postgresql.Driver",
        "'{ts}'",
    ),
    "oracle": Dialect(
        "oracle",
        "jdbc:oracle:thin:@{host}:{port}/{database}",
        "oracle.jdbc.OracleDriver",
        "TO_DATE('{ts}', 'YYYY-MM-DD HH24:MI:SS')",
        "TRUNC({column})",
    ),
}


class UnknownDialectError(ValueError):
    pass


def dialect(name: str | None) -> Dialect:
    try:
        return DIALECTS[name]
    except KeyError:
        raise UnknownDialectError(
            f"unknown database_type {name!r}; expected one of {sorted(DIALECTS)}"
        ) from None


def connection_options(source: SourceSpec, user: str | None = None, password: str | None = None,
                       trust_server_certificate: bool = False, fetchsize: int = 10000) -> dict[str, str]:
    """Spark JDBC reader options for a source. The password is included only if given."""
    d = dialect(source.database_type)
    opts = {
        "url": d.url(source.host, source.port, source.database, trust_server_certificate),
        "driver": d.driver,
        "fetchsize": str(fetchsize),
        "preferTimestampNTZ": "true",
    }
    if user or source.user:
        opts["user"] = user or source.user
    if password is not None:
        opts["password"] = password
    return opts


def connection_table(spark: SparkSession, sources: list[SourceSpec], day: dt.date,
                     trust_server_certificate: bool = False) -> DataFrame:
    """One row per source: source, database_type, url, driver, day_literal (no secrets)."""
    rows = []
    for s in sources:
        d = dialect(s.database_type)
        rows.append((s.name, s.database_type, d.url(s.host, s.port, s.database, trust_server_certificate),
                     d.driver, d.day_literal(day)))
    return spark.createDataFrame(
        rows, "source string, database_type string, url string, driver string, day_literal string"
    )


def read_query(spark: SparkSession, options: dict[str, str], sql: str) -> DataFrame:
    """Run SQL text in the database and return its result as one JDBC partition."""
    return spark.read.format("jdbc").options(**options).option("query", sql).load()


def read_relation(spark: SparkSession, options: dict[str, str], relation: str,
                  predicates: list[str] | None = None) -> DataFrame:
    """Read a table; with ``predicates`` each one becomes a parallel partition."""
    if predicates:
        props = {k: v for k, v in options.items() if k != "url"}
        return spark.read.jdbc(options["url"], relation, predicates=predicates, properties=props)
    return spark.read.format("jdbc").options(**options).option("dbtable", relation).load()


def day_rows_query(d: Dialect, relation: str, cursor: str, first: dt.date, last: dt.date) -> str:
    """SQL that counts the rows of each day of a range inside the database."""
    day = d.day_pattern.format(column=cursor)
    return (f"SELECT {day} AS CURSOR_DAY, COUNT(*) AS DAY_ROWS FROM {relation} WHERE {cursor} >= {d.day_literal(first)} "
            f"AND {cursor} < {d.day_literal(last + dt.timedelta(days=1))} GROUP BY {day}")


def day_predicates(d: Dialect, cursor: str, first: dt.date, last: dt.date,
                   max_partitions: int = 64, rows: dict[dt.date, int] | None = None) -> list[str]:
    """Split the days ``first`` .. ``last`` into at most ``max_partitions`` contiguous cursor ranges.

    Each predicate opens its own connection, so their number is capped. With
    the number of ``rows`` of each day, the ranges hold about as many rows
    each, and full days are cut by the hour. Without it they are whole hours
    of equal length.
    """
    hours = ((last - first).days + 1) * 24
    if hours <= 0:
        return []
    if rows:
        full, cells = sum(rows.values()) / max_partitions / 4, []
        for day, n in sorted(rows.items()):
            start = dt.datetime.combine(day, dt.time())
            cells += [(start + dt.timedelta(hours=h), n / 24) for h in range(24)] if n > full else [(start, n)]
        cells[0] = (dt.datetime.combine(first, dt.time()), cells[0][1])
        return [f"{cursor} >= {d.day_literal(lower)} AND {cursor} < {d.day_literal(upper)}"
                for lower, upper, _ in pack(cells, dt.datetime.combine(last + dt.timedelta(days=1), dt.time()), max_partitions)]
    parts = min(hours, max_partitions)
    step = -(-hours // parts)
    origin = dt.datetime.combine(first, dt.time())
    preds = []
    for lo in range(0, hours, step):
        hi = min(lo + step, hours)
        preds.append(f"{cursor} >= {d.day_literal(origin + dt.timedelta(hours=lo))} "
                     f"AND {cursor} < {d.day_literal(origin + dt.timedelta(hours=hi))}")
    return preds
