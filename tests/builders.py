"""Small inputs made up for the tests, with the real table schemas (every unnamed column NULL)."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources.fact_schema import fact_schema
from ledgerline.sources.tables import SEGMENTS_SCHEMA

LOADED = datetime.datetime(2026, 8, 15, tzinfo=datetime.timezone.utc)


def _coerce(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return int(value)
    return value


def fact_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A fact DataFrame; ``period`` defaults to 202608, ``loaded_at`` to mid August 2026."""
    schema = fact_schema()
    out = []
    for r in rows:
        r = {"period": 202608, "loaded_at": LOADED, "document_type": 6, **r}
        out.append(tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def segment_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``(merchant_code, tax_id, dim_source, segment, economic_group)`` rows."""
    return spark.createDataFrame(rows, SEGMENTS_SCHEMA)
