"""Ingestion config documents: parsing, validation and table specs.

A config document maps each source (a database) to its dialect, connection
parameters and table queries. Two shapes exist:

* active: ``table_queries`` maps a table to ``{"data_query", "min_date_query"}``;
* legacy: ``table_queries`` maps a table to a bare day query string, and the
  source carries a ``historic_date`` to start loading from.

Day queries hold the token ``{read_data_of_date}``. Documents are parsed on
the executors with ``from_json``; only the small, validated per-table specs
are brought to the driver to plan the extracts.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KNOWN_DIALECTS = ("mssql", "postgresql", "oracle")

DATE_TOKEN = "{read_data_of_date}"

# The document is parsed loosely: a table's query entry is read as text so that
# both the object form (active) and the bare string form (legacy) survive.
CONFIG_SCHEMA = T.StructType([
    T.StructField("sources", T.MapType(T.StringType(), T.StructType([
        T.StructField("database_type", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("table_queries", T.MapType(T.StringType(), T.StringType())),
        T.StructField("schedule_time", T.StringType()),
        T.StructField("historic_date", T.StringType()),
    ]))),
])

QUERY_PAIR_SCHEMA = T.StructType([
    T.StructField("data_query", T.StringType()),
    T.StructField("min_date_query", T.StringType()),
])

CONFIG_TABLE_COLUMNS = [
    "config_name", "source", "table_name", "database_type", "data_query",
    "min_date_query", "schedule_time", "historic_date", "valid",
]

_FROM_RE = re.compile(r"\bfrom\s+([A-Za-z_][\w.$\"]*)", re.IGNORECASE)
_MIN_RE = re.compile(r"\bmin\s*\(\s*([A-Za-z_][\w$\"]*)\s*\)", re.IGNORECASE)
_BOUND_RE = re.compile(r"([A-Za-z_][\w$\"]*)\s*>=\s*(?:TO_DATE\s*\(\s*)?'\{read_data_of_date\}")


_DAY_BOUND = r"(?:to_date\s*\(\s*)?'\{{read_data_of_date\}}{time}'(?:\s*,\s*'[^']*'\s*\))?"
_DAY_SLICE_RE = re.compile(
    r"\s*select\s+\*\s+from\s+[\w.$\"]+\s+where\s+([\w$\"]+)\s*>=\s*" + _DAY_BOUND.format(time="(?: 00:00:00)?")
    + r"\s+and\s+\1\s*<=?\s*" + _DAY_BOUND.format(time=" 23:59:59") + r"\s*;?\s*", re.IGNORECASE)


def is_day_slice(data_query: str | None) -> bool:
    """Whether a day query selects all columns of one relation from midnight to the day's last second, and nothing else."""
    return data_query is not None and _DAY_SLICE_RE.fullmatch(data_query) is not None


@dataclass(frozen=True)
class TableSpec:
    """One configured table: identity ``(source, table_name)`` plus how to read it."""

    source: str
    table_name: str
    relation: str | None = None
    cursor: str | None = None
    data_query: str | None = None
    min_date_query: str | None = None
    historic_date: dt.date | None = None
    database_type: str | None = None

    @property
    def key(self) -> tuple[str, str]:
        return (self.source, self.table_name)


@dataclass(frozen=True)
class SourceSpec:
    """One configured database. Credentials are never part of the spec."""

    name: str
    database_type: str
    host: str | None = None
    port: str | None = None
    database: str | None = None
    user: str | None = None
    jdbc_driver_path: str | None = None
    schedule_time: str | None = None
    historic_date: dt.date | None = None
    tables: tuple[TableSpec, ...] = field(default_factory=tuple)


def relation_of(query: str | None) -> str | None:
    """The first relation named after FROM in a query, or None."""
    if not query:
        return None
    m = _FROM_RE.search(query)
    return m.group(1).strip('"') if m else None


def cursor_of(data_query: str | None, min_date_query: str | None) -> str | None:
    """The cursor column: the argument of ``min(...)`` or the column bounded by the date token."""
    for text, pattern in ((min_date_query, _MIN_RE), (data_query, _BOUND_RE)):
        if text:
            m = pattern.search(text)
            if m:
                return m.group(1).strip('"')
    return None


def bind_day(template: str, day: dt.date) -> str:
    """Replace only the exact date token; other braces in the SQL stay as written."""
    return template.replace(DATE_TOKEN, day.isoformat())


def parse_configs(configs: DataFrame) -> DataFrame:
    """Flatten config documents into one row per configured table.

    Input columns: ``config_name``, ``body``. Output columns are
    ``CONFIG_TABLE_COLUMNS``. A body that is not a JSON object with a
    ``sources`` map yields one row with null source and table and
    ``valid = false``; an unknown dialect makes its tables invalid.
    """
    parsed = configs.select(
        "config_name",
        F.from_json("body", CONFIG_SCHEMA, {"mode": "PERMISSIVE"}).alias("doc"),
    )
    sources = parsed.select(
        "config_name",
        F.col("doc.sources").alias("sources"),
    )
    good = sources.where(F.col("sources").isNotNull()).select(
        "config_name", F.explode("sources").alias("source", "spec")
    )
    tables = good.select(
        "config_name", "source",
        F.col("spec.database_type").alias("database_type"),
        F.col("spec.schedule_time").alias("schedule_time"),
        F.try_to_date(F.col("spec.historic_date")).alias("historic_date"),
        F.explode_outer("spec.table_queries").alias("table_name", "entry"),
    )
    entry = F.trim(F.col("entry"))
    as_pair = F.from_json(F.col("entry"), QUERY_PAIR_SCHEMA)
    is_object = entry.startswith("{")
    rows = tables.select(
        "config_name", "source", "table_name", "database_type",
        F.when(is_object, as_pair.getField("data_query")).otherwise(F.col("entry")).alias("data_query"),
        F.when(is_object, as_pair.getField("min_date_query")).alias("min_date_query"),
        "schedule_time", "historic_date",
        (F.coalesce(F.col("database_type").isin(*KNOWN_DIALECTS), F.lit(False))
         & F.col("table_name").isNotNull()).alias("valid"),
    )
    broken = sources.where(F.col("sources").isNull()).select(
        "config_name",
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("table_name"),
        F.lit(None).cast("string").alias("database_type"),
        F.lit(None).cast("string").alias("data_query"),
        F.lit(None).cast("string").alias("min_date_query"),
        F.lit(None).cast("string").alias("schedule_time"),
        F.lit(None).cast("date").alias("historic_date"),
        F.lit(False).alias("valid"),
    )
    return rows.unionByName(broken)


def load_sources(configs: DataFrame, config_name: str) -> list[SourceSpec]:
    """Valid sources and tables of one config document, as driver-side specs.

    Config documents are small control data, so collecting the rows of one
    document is bounded by the number of configured tables.
    """
    doc = configs.where(F.col("config_name") == config_name)
    table_rows = parse_configs(doc).where("valid").collect()
    params = (
        doc.select(F.explode(F.from_json("body", CONFIG_SCHEMA).getField("sources")).alias("source", "spec"))
        .select("source", F.col("spec.params").alias("params"))
        .collect()
    )
    param_by_source = {r["source"]: (r["params"] or {}) for r in params}
    grouped: dict[str, list] = {}
    for r in table_rows:
        grouped.setdefault(r["source"], []).append(r)
    specs = []
    for source, rows in grouped.items():
        p = param_by_source.get(source, {})
        first = rows[0]
        tables = tuple(
            TableSpec(
                source=source,
                table_name=r["table_name"],
                relation=relation_of(r["data_query"]),
                cursor=cursor_of(r["data_query"], r["min_date_query"]),
                data_query=r["data_query"],
                min_date_query=r["min_date_query"],
                historic_date=r["historic_date"],
                database_type=r["database_type"],
            )
            for r in rows
        )
        specs.append(SourceSpec(
            name=source,
            database_type=first["database_type"],
            host=p.get("host"),
            port=p.get("port"),
            database=p.get("database"),
            user=p.get("user"),
            jdbc_driver_path=p.get("jdbc_driver_path"),
            schedule_time=first["schedule_time"],
            historic_date=first["historic_date"],
            tables=tables,
        ))
    return specs


def invalid_entries(configs: DataFrame, config_name: str) -> list[tuple[str, str, str]]:
    """``(source, table_name, database_type)`` of the configured tables that cannot run; '' where a part is missing."""
    rows = parse_configs(configs.where(F.col("config_name") == config_name)).where("not valid")
    return [tuple(x or "" for x in r) for r in rows.select("source", "table_name", "database_type").collect()]


def load_tables(configs: DataFrame, config_name: str) -> list[TableSpec]:
    return [t for s in load_sources(configs, config_name) for t in s.tables]
