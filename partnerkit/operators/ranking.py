"""Distributed ranking without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLED_PER_BUCKET = 20


def global_rank(df: DataFrame, order_cols: list[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order_cols`` order, ties broken by the listed columns only.

    Rows fall into buckets by comparison with split values that are fixed beforehand, so a
    row has the same bucket however often it is computed. Each bucket numbers its rows,
    and the sizes of the buckets before it (one small row each) are added. Unlike a window
    without ``partitionBy``, no single task holds all rows.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A sample by hash, of a size that depends on the number of buckets only.
    sample = (df.select(*order_cols).distinct().orderBy(F.xxhash64(*order_cols)).limit(n * SAMPLED_PER_BUCKET)
              .orderBy(*order_cols).collect())
    if not sample:
        return df.withColumn(name, F.lit(None).cast("long"))  # no rows
    splits = sample[::SAMPLED_PER_BUCKET]
    key, types = F.struct(*order_cols), dict(df.dtypes)
    bounds = [F.struct(*[F.lit(r[c]).cast(types[c]).alias(c) for c in order_cols]) for r in splits]
    rows = df.withColumn("_bucket", F.size(F.filter(F.array(*bounds), lambda b: b <= key)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    return (rows.withColumn("_local", local).join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_bucket", "_local", "_offset"))
