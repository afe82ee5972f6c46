"""Laws of undone imports, listing periods, retired partners, repaired points and map tiles."""

import os

from pyspark.sql import functions as F

from partnerkit.operators.tiles import tile_clusters
from partnerkit.plans import catalog_reports, history, imports, repair
from partnerkit.sources.catalog import read_catalog
from partnerkit.sources.tables import Tables
from tests.fixtures import ts, write_tables
from tests.test_jobs import bag


def test_undone_batches_stay_out(spark, sf_small, scratch):
    store = os.path.join(scratch, "store")
    ids = [r[0] for r in Tables(spark, sf_small).import_batches.select("batch_id").orderBy("submitted_at", "batch_id").collect()]
    imports.run_batches_in_order(spark, sf_small, store, batches_per_step=2, max_steps=1)
    # One batch that is recorded and one that is not yet.
    once = imports.run_undo(spark, sf_small, store, [ids[0], ids[-1]])
    twice = imports.run_undo(spark, sf_small, store, [ids[-1]])
    assert twice.version == once.version and twice.steps_run == 0
    listed = imports.batch_report(spark, store).select("batch_id")
    assert {r[0] for r in listed.collect()} == set(ids[1:-1])
    nothing = imports.run_undo(spark, sf_small, store, ids)
    assert bag(nothing.catalog) == bag(read_catalog(spark, os.path.join(sf_small, "partner_catalog.parquet")))


def test_undo_leaves_partners_that_the_batch_does_not_name(spark, scratch):
    # Partners, batches and registry names are made up for the test.
    contracts = [(1, 1, "1.xlsx", 2, "D A01", "a", "Berlin", "DE", "0541", "D A01, KMA", ts(2)),
                 (2, 1, "1.xlsx", 3, "D B01", "b", "Berlin", "DE", "0541", "D B01, KMA", ts(2)),
                 (3, 2, "2.xlsx", 2, "D B01", "b", "Berlin", "DE", "0613", "D B01, KI", ts(3))]
    folders = [write_tables(spark, os.path.join(scratch, year), {
        "agreements": contracts, "import_batches": [(1, "PřF", "1.xlsx", ts(1)), (2, "FF", "2.xlsx", ts(2))], "partner_catalog": [],
        "institutions": [(code, f"{code} {year}", None, None, "Berlin", "DE") for code in ("D A01", "D B01")]})
        for year in ("old", "new")]
    store = os.path.join(scratch, "store")
    imports.run_batches_in_order(spark, folders[0], store)
    for undone in (2, 99):  # batch 99 was never submitted
        catalog = imports.run_undo(spark, folders[1], store, [undone]).catalog
        assert bag(catalog.select("code", "faculty", "university", "field_codes")) == {
            ("D A01", "PřF", "D A01 old", ("0541",)): 1, ("D B01", "PřF", "D B01 new", ("0541",)): 1}
        assert {tuple(r) for r in imports.batch_report(spark, store).select("batch_id", "rows_without_point").collect()} == {(1, 2)}


def test_last_periods_are_the_rebuilt_catalog(spark, sf_small):
    now = history.catalog_history(spark, sf_small).filter("valid_to is null").select("code", "faculty", "departments", "field_codes")
    rebuilt = imports.rebuild_catalog(spark, sf_small).select("code", "faculty", "departments", "field_codes").distinct()
    assert bag(now) == bag(rebuilt)


def test_retiring_reports_what_it_removes(spark, sf_small, scratch):
    first = history.run_retire(spark, sf_small)
    stored = read_catalog(spark, os.path.join(sf_small, "partner_catalog.parquet"))
    assert first.removed_rows == stored.join(first.retired, "code", "left_semi").count()
    again = history.run_retire(spark, sf_small, first.path)
    assert again.removed_rows == 0 and bag(again.catalog) == bag(first.catalog)


def test_ended_exchanges(spark):
    # Contracts made up for the test: (code, batch, internal name).
    rows = [("A", 1, "A, X"), ("A", 2, "STORNO"), ("A", 3, "A, X"), ("B", 1, "STORNO"), ("B", 2, "storno"), ("C", 1, "C"),
            ("C", 2, "STORNO"), ("D", 2, "STORNO"), ("D", 2, "D, X"), ("E", 2, "STORNO"), ("E", 2, None), (None, 1, "STORNO")]
    agreements = spark.createDataFrame(rows, "code string, batch_id long, fullname string")
    batches = spark.createDataFrame([(1, "F", 1), (2, "F", 2), (3, "G", 1)], "batch_id long, faculty string, at int").select(
        "batch_id", "faculty", F.timestamp_seconds("at").alias("submitted_at"))
    assert {r[0] for r in history.ended_partners(agreements, batches).collect()} == {"C", "E"}


def test_tiles_add_up_on_every_level(spark, odd):
    made = catalog_reports.run_map_tiles(read_catalog(spark, os.path.join(odd, "partner_catalog.parquet")))
    located = read_catalog(spark, os.path.join(odd, "partner_catalog.parquet")).filter("latitude is not null and longitude is not null")
    sums = {r["zoom"]: r["n"] for r in made.tiles.groupBy("zoom").agg(F.sum("markers").alias("n")).collect()}
    assert set(sums) == set(range(19)) and set(sums.values()) == {located.count() - made.markers_off_the_map}
    # Points made up for the test: the corners of the map, and one beyond each of its edges.
    points = [("a", 85.0511, -180.0), ("b", -85.0511, 179.9999), ("c", 85.06, 0.0), (None, 0.0, 180.0)]
    tiles = tile_clusters(spark.createDataFrame(points, "code string, latitude double, longitude double"))
    last = (1 << 18) - 1
    assert {(r["x"], r["y"]) for r in tiles.filter("zoom = 18").collect()} == {(0, 0), (last, last)}


def test_repairing_points_twice_changes_nothing_more(spark, odd):
    first = repair.run_repair(spark, odd)
    assert sum(first.partners.values()) == first.catalog.filter("code is not null").select("code").distinct().count()
    again = repair.run_repair(spark, odd, first.path)
    assert bag(again.catalog.drop("point_source")) == bag(first.catalog.drop("point_source"))
    assert set(again.partners) <= {"stored", None}
