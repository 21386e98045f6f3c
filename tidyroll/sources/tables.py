"""Read the ingested tables, stored as one Parquet table per dataset in a shared directory."""

from pyspark.sql import DataFrame, SparkSession

from tidyroll.datasets import DATASETS
from tidyroll.session import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def dataset_paths(data_dir: str) -> dict[str, str]:
    """Return the paths of the four datasets, keyed by name."""
    return {name: table_path(data_dir, name) for name in DATASETS}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, validating its columns if it is one of the four datasets."""
    table = spark.read.parquet(table_path(data_dir, name))
    if name in DATASETS:
        DATASETS[name].check(table.columns)
    return table


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, running file listing and schema inference concurrently."""
    return list(
        run_concurrently(spark, lambda name: read_table(spark, data_dir, name), names)
    )


def read_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four datasets, keyed by name."""
    return dict(zip(DATASETS, read_tables(spark, data_dir, *DATASETS)))
