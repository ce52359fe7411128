"""Readers for the input tables, always with their declared schema.

Reading with a declared schema (never inferring it) keeps types stable across
files, avoids an inference pass over the data, and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.components import reliable_checkpoint
from tarmac.schemas import (
    AIRPORTS_SCHEMA,
    CARRIERS_SCHEMA,
    FLIGHT_LINES_SCHEMA,
    FLIGHT_ROWS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered flight records (``flight_rows``) with their declared types."""
    return spark.read.schema(FLIGHT_ROWS_SCHEMA).parquet(table_path(data_dir, "flight_rows"))


def read_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of delivered CSV files (``flight_lines``)."""
    return spark.read.schema(FLIGHT_LINES_SCHEMA).parquet(table_path(data_dir, "flight_lines"))


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension table."""
    return spark.read.schema(AIRPORTS_SCHEMA).parquet(table_path(data_dir, "airports"))


def read_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier dimension table."""
    return spark.read.schema(CARRIERS_SCHEMA).parquet(table_path(data_dir, "carriers"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other table of the folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    It is checkpointed first, so that counting and joining it compute it once.

    Dimension tables (airports, carriers) are small today, but their size is
    not promised, so the hint is given only behind a count; above the bound
    the join stays a shuffle join (and AQE may still switch it at run time).
    """
    df = reliable_checkpoint(df)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer splits than the cluster has cores.

    For CPU-heavy per-row work (parsing, unpivoting every column) a small
    input held in one Parquet row group would otherwise run in one task.
    Inputs with enough splits, every large one, are returned unchanged, so
    they are never shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
