"""Laws of catalog upkeep: comparing versions, refreshing, publishing the browse page."""

import os

from pyspark.sql import functions as F

from partnerkit.operators.facets import browse, facet_options, markers, publish_page
from partnerkit.plans.upkeep import run_refresh, snapshot_diff, under_every_faculty
from partnerkit.schemas import CATALOG
from partnerkit.sources.catalog import empty_catalog, read_catalog
from tests.oracle import spark_rows


def rows_of(df):
    return sorted(spark_rows(df, df.columns), key=repr)


def test_diff_of_versions(spark, odd):
    a = read_catalog(spark, os.path.join(odd, "partner_catalog.parquet"))
    b = read_catalog(spark, os.path.join(odd, "later_catalog.parquet"))
    assert snapshot_diff(a, a).count() == 0
    there = {r[:2]: r[2:] for r in rows_of(snapshot_diff(a, b))}
    back = {r[:2]: r[2:] for r in rows_of(snapshot_diff(b, a))}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {k: (swap[c], n, o, cols) for k, (c, o, n, cols) in there.items()}


def test_diff_tells_null_from_empty_and_counts_repeats(spark):
    def catalog(*rows):  # made-up partners
        return spark.createDataFrame([(c, "F", ["K"], u, "", None, lon, 1.0, None, codes, "Law") for c, u, lon, codes in rows], CATALOG)

    old = catalog(("A", None, 0.0, ["1", "2"]), ("B", "u", 1.0, []), ("C", "u", -0.0, ["2", "1", "1"]), (None, "u", 1.0, []))
    new = catalog(("A", "", 2.0, ["2", "1"]), ("B", "u", 1.0, []), ("B", "u", 1.0, []), ("C", "u", 0.0, ["1", "2"]))
    assert rows_of(snapshot_diff(old, new)) == sorted([
        ("A", "Law", "changed", 1, 1, ("longitude", "university")), ("B", "Law", "changed", 1, 2, ()),
        (None, "Law", "removed", 1, 0, ())], key=repr)


def test_refreshing_twice_changes_nothing(spark, odd):
    once = run_refresh(spark, odd)
    twice = run_refresh(spark, odd, once.path)
    assert once.path != twice.path
    assert rows_of(once.catalog) == rows_of(twice.catalog)
    assert once.rows_without_point == once.catalog.filter("longitude is null or latitude is null").count()


def test_published_parts_read_back(spark, odd, scratch):
    catalog = read_catalog(spark, os.path.join(odd, "partner_catalog.parquet"))
    for name, selection in {"all": None, "none": {"faculty": ["no such faculty"]}}.items():
        counts = dict(publish_page(catalog, selection, f"{scratch}/{name}").collect())
        for part, want in {"table": browse(catalog, selection), "facets": facet_options(catalog),
                           "markers": markers(catalog, selection)}.items():
            got = spark.read.parquet(f"{scratch}/{name}/{part}")
            assert got.columns == want.columns and rows_of(got) == rows_of(want) and counts[part] == want.count()
        assert counts["table"] == (catalog.count() if selection is None else 0)


def test_shared_faculties_read_the_catalog_once(spark):
    # A catalog row and a batch made up for the test.
    catalog = spark.range(7, 8).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in CATALOG]).withColumn("code", F.lit("D A01"))
    partners = spark.createDataFrame([("D A01", "FF", ["KHI"], 1, 1), ("D A01", "PřF", ["KMA"], 2, 2)],
                                     "code string, faculty string, departments array<string>, batch_id long, submitted_at long")
    shared = under_every_faculty(catalog, empty_catalog(spark), partners)
    assert shared._jdf.queryExecution().executedPlan().toString().count("Range (7, 8") == 1
    assert {(r["faculty"], *r["departments"]) for r in shared.collect()} == {("FF", "KHI"), ("PřF", "KMA")}
