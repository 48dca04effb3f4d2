"""Copies of a lake without personal data, in which a person stays recognisable.

A token is a keyed hash (HMAC-SHA-256) of a value: the same secret gives the
same token on every day, in every table and run, and nobody without the secret
can find a value by trying all phone numbers. The hash is computed in Python
workers, because a secret in a SQL expression would show in plans and event logs.
"""

from __future__ import annotations

import hmac
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.sinks import write_days
from tidemark.sources.lake import read_lake


@dataclass(frozen=True)
class Token:
    """A column that stands for ``value``. Tokens of one ``kind`` can be compared, in any table."""

    name: str
    kind: str
    value: Column


def tokens(secret: bytes, kind: str):
    """A column function: the token of a text; null for null."""
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")

    @F.pandas_udf("string")
    def token(values: pd.Series) -> pd.Series:
        known = {v: hmac.digest(secret, f"{kind}:{v}".encode(), "sha256").hex() for v in values.dropna().unique()}
        return values.map(known).astype(object).where(values.notna(), None)

    return token


def pseudonymised(rows: DataFrame, secret: bytes, replace: dict[str, Token], drop: list[str]) -> DataFrame:
    """``rows`` with the columns of ``replace`` turned into tokens, in their places, and those of ``drop`` left out."""
    missing = sorted({*replace, *drop} - set(rows.columns))
    if missing:  # a renamed column must not slip through with its personal data
        raise ValueError(f"no such columns: {missing}")
    return rows.select(*[tokens(secret, replace[c].kind)(replace[c].value.cast("string")).alias(replace[c].name) if c in replace else F.col(c)
                         for c in rows.columns if c not in drop])


def copy_lake(spark: SparkSession, lake: str, schema: T.StructType, copy: str, secret: bytes, replace: dict[str, Token],
              drop: list[str]) -> DataFrame:
    """Write a pseudonymised copy of a lake to the folder ``copy``, day by day as landed, and read it back."""
    rows = pseudonymised(read_lake(spark, lake, schema), secret, replace, drop)
    write_days(rows, copy)
    return read_lake(spark, copy, rows.schema)
