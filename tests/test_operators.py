"""Distributed ranking, and how contracts are merged."""

import os

from pyspark.sql import functions as F

from partnerkit.operators.contracts import consolidate
from partnerkit.operators.ranking import global_rank
from partnerkit.schemas import AGREEMENTS


def test_global_rank_matches_sorted_order(spark):
    rows = [(float(i % 7), f"c{i:03d}") for i in range(200)] + [(None, "x"), (3.0, None)]
    df = spark.createDataFrame(rows, "d double, code string")
    got = {r["code"]: r["rank"] for r in global_rank(df, ["d", "code"], partitions=5).collect()}
    key = [(d is not None, d or 0.0, code is not None, code or "") for d, code in rows]
    want = {code: sorted(key).index(k) + 1 for k, (_, code) in zip(key, rows)}
    assert got == want


def test_global_rank_of_many_written_rows(spark, scratch):
    n = 2_000_000
    df = spark.range(n).select(((F.col("id") * 7919) % 1009).cast("double").alias("d"), F.col("id").alias("code"),
                               F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    path = os.path.join(scratch, "ranked")
    global_rank(df, ["d", "code"]).write.parquet(path)
    r = spark.read.parquet(path).agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(r) == (n, n, 1, n)


def test_contracts_of_one_file_are_dealt_out_before_they_are_merged(spark):
    live = spark.createDataFrame([], AGREEMENTS).coalesce(1)
    plan = consolidate(live)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
