"""Input tables read as Parquet with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from partnerkit.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder; ``given`` tables take the place of its own."""

    def __init__(self, spark: SparkSession, folder: str | None, given: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder and folder.rstrip("/")
        self.given = given or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.given[name] if name in self.given else read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    @property
    def catalog_path(self) -> str | None:
        """Where the folder's catalog is stored; None without a folder."""
        return self.folder and table_path(self.folder, "partner_catalog")
