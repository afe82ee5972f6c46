"""Tables kept in hash buckets: a change rewrites only the buckets of its keys, and an erase writes only marks.

Layout under the table's folder::

    rows/<change>/_bucket=<n>/    rows that a change wrote
    marks/<change>/_bucket=<n>/   keys that an erase marked as deleted
    manifest/<version>/           one row per bucket: the change that holds its rows, and its marks

Nothing is ever overwritten. The manifest is written last, so a change that was cut off leaves the
version before it in place, and every earlier version stays readable. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerkit.schemas import CATALOG
from partnerkit.session import list_subdirs, path_exists

MANIFEST = "bucket int, rows string, marks array<string>"
# Enough for a table of some gigabytes. Each bucket is a folder of its own, which costs time on slow file systems.
BUCKETS = 8


@dataclass(frozen=True)
class Bucket:
    """Where the rows and the deletion marks of one bucket are; no rows: the bucket is empty."""

    rows: str | None = None
    marks: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class BucketTable:
    """A table whose rows lie in buckets by the hash of ``bucket_by``, one of the ``key`` columns."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: tuple[str, ...] = ("code",)
    bucket_by: str = "code"

    def versions(self) -> list[str]:
        """Finished versions, oldest first."""
        return [v for v in list_subdirs(self.spark, f"{self.path}/manifest")
                if path_exists(self.spark, f"{self.path}/manifest/{v}/_SUCCESS")]

    def buckets(self, version: str | None = None) -> list[Bucket]:
        """The buckets of a version (the latest by default), in order."""
        version = version or self.versions()[-1]
        rows = self.spark.read.schema(MANIFEST).json(f"{self.path}/manifest/{version}").collect()
        return [Bucket(r["rows"], r["marks"]) for r in sorted(rows, key=lambda r: r["bucket"])]

    def create(self, rows: DataFrame, buckets: int = BUCKETS) -> str:
        """Write the first version; returns its name. Choose ``buckets`` so that each holds some hundred megabytes."""
        if self.versions():
            raise FileExistsError(f"a table is stored at {self.path}")
        return self._publish(self._write("rows", rows, range(buckets), [Bucket()] * buckets))

    def read(self, version: str | None = None, only: Iterable[int] | None = None) -> DataFrame:
        """The rows of a version without the deleted ones; ``only`` restricts the reading to some buckets."""
        held = self.buckets(version)
        chosen = [(n, held[n]) for n in (range(len(held)) if only is None else only) if held[n].rows]
        plain = [f"{self.path}/rows/{b.rows}/_bucket={n}" for n, b in chosen if not b.marks]
        marked = [f"{self.path}/rows/{b.rows}/_bucket={n}" for n, b in chosen if b.marks]
        marks = [f"{self.path}/marks/{m}/_bucket={n}" for n, b in chosen for m in b.marks]
        parts = [self.spark.read.schema(self.schema).parquet(*plain)] if plain else []
        if marked:
            keys = self.spark.read.schema(T.StructType([self.schema[k] for k in self.key])).parquet(*marks)
            parts.append(self.spark.read.schema(self.schema).parquet(*marked).join(keys, list(self.key), "left_anti")
                         .select(*self.schema.names))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)

    def read_keys(self, keys: DataFrame, version: str | None = None) -> DataFrame:
        """The rows whose ``bucket_by`` value is in ``keys``, read from the buckets of these values only."""
        touched = self._touched(keys, len(self.buckets(version)))
        return self.read(version, touched).join(keys.select(self.bucket_by), self.bucket_by, "left_semi")

    def replace(self, keys: DataFrame, rows: DataFrame, version: str | None = None) -> str:
        """Replace all rows of ``keys`` by ``rows``, which hold no other keys; returns the new version.

        Only the buckets of the keys are read and written, and their marks are settled on the way. Keys with
        a null part match nothing. The change applies to ``version``, the latest by default.
        """
        held = self.buckets(version)
        touched = self._touched(keys, len(held))
        kept = self.read(version, touched).join(keys.select(*self.key).distinct(), list(self.key), "left_anti")
        new = kept.select(*self.schema.names).unionByName(rows.select(*self.schema.names))
        return self._publish(self._write("rows", new, touched, held))

    def erase(self, keys: DataFrame, version: str | None = None) -> str:
        """Mark all rows of ``keys`` as deleted without reading or writing a row; returns the new version."""
        held = self.buckets(version)
        keys = keys.select(*self.key).dropna().distinct()
        return self._publish(self._write("marks", keys, self._touched(keys, len(held)), held))

    def _bucket(self, n: int) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(n)).cast("int")

    def _touched(self, keys: DataFrame, n: int) -> list[int]:
        return sorted(r[0] for r in keys.select(self._bucket(n)).distinct().collect())

    def _write(self, kind: str, rows: DataFrame, touched: Iterable[int], held: list[Bucket]) -> list[Bucket]:
        """Write the rows (or marks) of the touched buckets and return all buckets as they are then."""
        change, out = uuid.uuid4().hex, list(held)
        # Rebalancing lets Spark split a large bucket over several tasks and join small ones.
        (rows.withColumn("_bucket", self._bucket(len(held))).hint("rebalance", "_bucket")
         .write.partitionBy("_bucket").parquet(f"{self.path}/{kind}/{change}"))
        written = {int(s.partition("=")[2]) for s in list_subdirs(self.spark, f"{self.path}/{kind}/{change}") if "=" in s}
        for n in touched:
            if kind == "rows":
                out[n] = Bucket(change if n in written else None)
            elif n in written and held[n].rows:
                out[n] = replace(held[n], marks=[*held[n].marks, change])
        return out

    def _publish(self, buckets: list[Bucket]) -> str:
        taken = list_subdirs(self.spark, f"{self.path}/manifest")
        number = int(taken[-1].partition("-")[0]) + 1 if taken else 1
        version = f"{number:012d}-{uuid.uuid4().hex[:12]}"
        (self.spark.createDataFrame([(n, b.rows, b.marks) for n, b in enumerate(buckets)], MANIFEST)
         .coalesce(1).write.json(f"{self.path}/manifest/{version}"))
        return version


def stored_buckets(spark: SparkSession, path: str) -> tuple[BucketTable, str | None] | None:
    """The catalog in buckets at ``path`` and the version that the path names; None if it is stored in another way.

    The path is that of the table, for its latest version, or ``<table>/manifest/<version>``.
    """
    table, _, version = path.rstrip("/").partition("/manifest/")
    if not path_exists(spark, f"{table}/manifest"):
        return None
    return BucketTable(spark, table, CATALOG), version or None
