"""JSON text read by the letter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_strict_json(text: Column, schema: T.DataType) -> Column:
    """The value of a text that is exactly one JSON value of ``schema``, else null.

    Spark's own reader accepts single quotes and ignores what follows the
    value. Read as the only element of an array, such text has no value.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return F.when(F.size(listed) == 1, listed[0])
