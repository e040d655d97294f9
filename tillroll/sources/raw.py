"""Typed readers for the raw tables.

Parquet inputs are read with the declared schema, so a file whose column types
drift fails at the scan instead of producing wrong numbers later. CSV inputs are
read positionally against the same schemas (the header is skipped, never used to
bind columns) and fail on the first malformed row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.schemas import BRANCH_SCHEMAS, RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of one raw table inside an input folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    return spark.read.schema((RAW_SCHEMAS | BRANCH_SCHEMAS)[name]).parquet(table_path(folder, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             date_format: str = "M/d/yyyy", encoding: str = "UTF-8") -> DataFrame:
    """Read a delimited text export against a declared schema.

    Fields bind by position; the header line is skipped. Quoted fields may hold the
    separator, an empty field is NULL, and dates use unpadded month-first text by
    default. Any row that does not fit the schema fails the read.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", date_format)
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str, name: str, date_format: str = "M/d/yyyy") -> DataFrame:
    """Read a CSV export of one raw table against its declared schema."""
    return read_csv(spark, path, RAW_SCHEMAS[name], date_format=date_format)


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of the retail star schema."""

    shops: DataFrame
    product_feed: DataFrame
    fx_rates: DataFrame
    shoppers: DataFrame
    order_lines: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(**{name: read_raw(spark, folder, name) for name in RAW_SCHEMAS})

    @classmethod
    def from_csv_folder(cls, spark: SparkSession, folder: str,
                        date_format: str = "M/d/yyyy") -> "RawTables":
        """The five tables from ``<name>.csv`` exports in ``folder``."""
        return cls(**{
            name: read_raw_csv(spark, f"{folder.rstrip('/')}/{name}.csv", name, date_format)
            for name in RAW_SCHEMAS
        })
