"""Catalogs in hash buckets: changes touch only the buckets of their keys."""

import os

import pytest
from pyspark.sql import functions as F

from partnerkit.plans import erase, imports
from partnerkit.schemas import CATALOG
from partnerkit.sources.buckets import BucketTable
from partnerkit.sources.catalog import read_catalog
from tests.test_jobs import bag


@pytest.fixture()
def stored(spark, odd, scratch):
    rows = read_catalog(spark, os.path.join(odd, "partner_catalog.parquet"))
    table = BucketTable(spark, os.path.join(scratch, "catalog"), CATALOG)
    table.create(rows, buckets=16)
    return table, rows


def written_rows(table):
    """Every file of rows under the table."""
    return {os.path.join(d, f) for d, _, files in os.walk(os.path.join(table.path, "rows")) for f in files if f.endswith(".parquet")}


def test_round_trip_and_refusal_to_create_twice(spark, stored):
    table, rows = stored
    assert bag(table.read()) == bag(rows) == bag(read_catalog(spark, table.path))
    assert rows.filter("code is null").count() > 0
    with pytest.raises(FileExistsError):
        table.create(rows)


def test_replace_rewrites_only_the_buckets_of_its_keys(spark, stored):
    table, rows = stored
    old, before = table.versions()[0], table.buckets()
    code = rows.filter("code is not null").agg(F.min("code")).first()[0]
    key = spark.createDataFrame([(code,), (None,)], "code string")
    new = rows.filter(F.col("code") == code).limit(1).withColumn("faculty", F.lit("Changed"))
    table.replace(key.dropna(), new)
    after = table.buckets()
    assert sum(a != b for a, b in zip(before, after)) == 1
    want = rows.filter(F.col("code").isNull() | (F.col("code") != code)).unionByName(new)
    assert bag(table.read()) == bag(want)
    assert bag(table.read(old)) == bag(rows)
    # A key with a null part keeps the rows that have no code.
    table.replace(key, new)
    assert bag(table.read()) == bag(want)


def test_erase_writes_marks_that_later_changes_settle(spark, stored):
    table, rows = stored
    codes = [r[0] for r in rows.filter("code is not null").select("code").distinct().orderBy("code").limit(5).collect()]
    files = written_rows(table)
    keys = spark.createDataFrame([(c,) for c in [*codes, None, "never stored"]], "code string")
    table.erase(keys)
    table.erase(keys)
    assert written_rows(table) == files
    left = rows.filter(F.col("code").isNull() | ~F.col("code").isin(codes))
    assert bag(table.read()) == bag(left)
    # An erased partner that is imported again comes back, and its bucket has no marks left.
    back = rows.filter(F.col("code") == codes[0])
    table.replace(back.select("code"), back)
    assert bag(table.read()) == bag(left.unionByName(back))
    assert any(b.marks for b in table.buckets()) and not all(b.marks for b in table.buckets())


def test_a_change_that_was_cut_off_is_not_seen(spark, stored):
    table, rows = stored
    os.makedirs(os.path.join(table.path, "manifest", "000000000002-cut", "_temporary"))
    assert bag(table.read()) == bag(rows)
    table.erase(rows.select("code"))
    assert table.versions()[-1].startswith("000000000003-")
    assert bag(table.read()) == bag(rows.filter("code is null"))
    table.replace(rows.select("code"), rows.filter("code is not null"))
    assert bag(table.read()) == bag(rows)


def test_jobs_give_the_same_catalog_with_and_without_buckets(spark, sf_small, scratch):
    table = BucketTable(spark, os.path.join(scratch, "catalog"), CATALOG)
    table.create(read_catalog(spark, os.path.join(sf_small, "partner_catalog.parquet")))
    for job in (imports.run_import_batch, erase.run_erase):
        whole = job(spark, sf_small, catalog_path=None if job is imports.run_import_batch else whole.path)
        part = job(spark, sf_small, catalog_path=table.path)
        assert bag(part.catalog) == bag(whole.catalog) == bag(read_catalog(spark, table.path))
        if job is erase.run_erase:
            assert part.removed_rows == whole.removed_rows
        else:
            assert part.rows_without_point == whole.rows_without_point
    assert len(table.versions()) == 3
