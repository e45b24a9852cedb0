"""Readers for the six finance tables and the period scans.

Tables are Parquet folders or files named after the table under a base
folder.  Readers are lazy: Catalyst prunes columns and pushes the period
filter into the Parquet scan, so reading one month of a wide fact reads only
that month's row groups and only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.fact_schema import fact_schema

FACT = "profit_base"
SEGMENTS = "segment_map"
PRODUCTS = "product_catalog"
CHART = "statement_chart"
TERMINAL_LEGACY = "terminal_legacy"
TERMINAL_MIGRATED = "terminal_migrated"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Declared schemas of the dimensions; the fact's is generated in fact_schema.
SEGMENTS_SCHEMA = "merchant_code string, tax_id string, dim_source string, segment string, economic_group string"
PRODUCTS_SCHEMA = "product string, subproduct string, product_name string"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a table; with a declared schema no job is spent inferring it from file footers."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base, name))


def read_fact(spark: SparkSession, base: str) -> DataFrame:
    """The monthly profitability fact: its declared columns and any further ones its files hold."""
    found = spark.read.option("mergeSchema", "true").parquet(table_path(base, FACT)).schema
    declared = fact_schema()
    known = {f.name.lower() for f in declared.fields}
    further = [f for f in found.fields if f.name.lower() not in known]
    return read_table(spark, base, FACT, T.StructType([*declared.fields, *further]))


def read_segments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SEGMENTS, SEGMENTS_SCHEMA)


def read_products(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PRODUCTS, PRODUCTS_SCHEMA)


def read_chart(spark: SparkSession, base: str) -> DataFrame:
    """The statement's chart: which fact columns feed which line, and on which rows."""
    return read_table(spark, base, CHART)


def read_terminal_legacy(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TERMINAL_LEGACY)


def read_terminal_migrated(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TERMINAL_MIGRATED)


def _period_literal(df: DataFrame, period: int | str, column: str) -> Column:
    """The period as a literal of the column's own type, so the filter prunes."""
    dtype = df.schema[column].dataType.simpleString()
    if dtype == "string":
        return F.lit(str(period))
    return F.lit(int(period)).cast(dtype)


def scan_period_range(df: DataFrame, lo: int, hi: int, column: str = "period") -> DataFrame:
    """Rows with ``lo <= period <= hi`` (inclusive), compared in the column's type."""
    c = F.col(column)
    return df.where((c >= _period_literal(df, lo, column)) & (c <= _period_literal(df, hi, column)))


def scan_period(df: DataFrame, period: int | str | None = None, column: str = "period") -> DataFrame:
    """One month, or every month when ``period`` is None.

    The column may be int or text; the literal takes the column's type so
    the comparison is a plain pushed-down equality on the raw column.
    """
    if period is None:
        return df
    return df.where(F.col(column) == _period_literal(df, period, column))
