"""Reading the feeds and master tables.

Tables are Parquet files or folders named after the table under one root
(``<root>/<name>.parquet``). Reads declare nothing beyond the path: Catalyst
prunes the columns each report uses and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLES = ("reps", "accounts", "rep_activity", "deals", "deal_changes", "quota",
          "forecasts", "commission_feed", "sponsorships", "feed_arrivals")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the named table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table in the given schema; empty while nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).deals``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.root, name)


def read_feed(spark: SparkSession, path: str, schema: StructType | str | None = None,
              sep: str = ",", header: bool = True) -> DataFrame:
    """Read a delimited feed file or folder.

    With a schema (a ``StructType`` or DDL text), lines that do not parse land
    in ``_corrupt_record`` instead of failing the job, so the caller can send
    them to the exception log; the header must name the declared columns.
    Without one, types are inferred (an extra pass over the data).
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    corrupt = "_corrupt_record"
    if isinstance(schema, str):
        if corrupt not in schema:
            schema = f"{schema}, {corrupt} string"
    elif corrupt not in schema.fieldNames():
        schema = StructType(list(schema.fields)).add(corrupt, "string")
    return (reader.schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt)
            .option("enforceSchema", False).csv(path))
