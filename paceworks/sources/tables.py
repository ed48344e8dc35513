"""Readers that apply the declared schemas.

A source lives at ``<source_dir>/<name>.parquet`` (a file or a folder of
part files).  Reading checks the stored column names against the declared
schema, so a missing column fails the load, and projects the declared
columns with their declared types; Spark still prunes unused columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceworks.session import require_utc
from paceworks.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return posixpath.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema; the session must run in UTC."""
    require_utc(spark)
    schema = SCHEMAS[name]
    path = table_path(source_dir, name)
    df = spark.read.parquet(path)
    stored = {f.name.lower(): f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in stored]
    if missing:
        raise ValueError(f"{name} at {path} lacks declared columns: {', '.join(missing)}")
    return df.select(*[
        (F.col(f.name) if stored[f.name.lower()] == f.dataType else F.col(f.name).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}
