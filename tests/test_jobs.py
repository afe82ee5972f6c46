"""Jobs that write: ordered import with resume, erase, export, ingestion, streaming restarts."""

import os

import pytest
from pyspark.sql import functions as F

from partnerkit.plans import erase, imports
from partnerkit.schemas import AGREEMENTS
from partnerkit.sources.catalog import catalog_text, export_catalog_sheet, read_catalog, read_catalog_sheet
from partnerkit.sources.keylists import read_key_file
from tests.fixtures import ts, write_tables
from tests.oracle import compare, duck


def bag(df):
    from collections import Counter
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_ordered_import_resumes_and_matches_one_by_one(spark, sf001, scratch):
    store_a = os.path.join(scratch, "a")
    first = imports.run_batches_in_order(spark, sf001, store_a, batches_per_step=3, max_steps=2)
    assert not first.finished and first.steps_run == 2
    resumed = imports.run_batches_in_order(spark, sf001, store_a, batches_per_step=7)
    assert resumed.finished
    ledger = imports.batch_report(spark, store_a)
    n_batches = spark.read.parquet(os.path.join(sf001, "import_batches.parquet")).count()
    assert ledger.select("batch_id").distinct().count() == ledger.count() == n_batches
    at_once = imports.run_batches_in_order(spark, sf001, os.path.join(scratch, "b"))
    assert bag(resumed.catalog) == bag(at_once.catalog)
    again = imports.run_batches_in_order(spark, sf001, store_a)
    assert again.steps_run == 0 and bag(again.catalog) == bag(at_once.catalog)
    ok, msg = compare(at_once.catalog, duck(sf001), imports.IMPORT_BATCHES_IN_ORDER_SQL)
    assert ok, msg


def test_steps_grow_with_the_pending_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(imports, "BATCHES_PER_STEP", 2)
    # Partners and batches are made up for the test.
    rows = [(i, i, f"{i}.xlsx", 2, "D ALPHA01", "alpha", "Berlin", "DE", f"{i:04d}", "D ALPHA01, KMA", ts(2)) for i in range(1, 31)]
    folder = write_tables(spark, os.path.join(scratch, "t"), {
        "agreements": rows, "import_batches": [(i, "PřF", f"{i}.xlsx", ts(1, i % 24)) for i in range(1, 31)], "partner_catalog": []})
    result = imports.run_batches_in_order(spark, folder, os.path.join(scratch, "store"))
    assert result.finished and result.steps_run == 8
    assert result.catalog.count() == 30


def test_ordered_import_survives_a_cut_write_and_takes_late_batches(spark, sf_small, scratch):
    import shutil

    folder, store = os.path.join(scratch, "tables"), os.path.join(scratch, "store")
    os.makedirs(folder)
    for f in os.listdir(sf_small):
        if not f.startswith("import_batches"):
            shutil.copyfile(os.path.join(sf_small, f), os.path.join(folder, f))
    batches = spark.read.parquet(os.path.join(sf_small, "import_batches.parquet"))
    late = batches.orderBy("submitted_at").limit(1).select("batch_id").first()[0]
    path = os.path.join(folder, "import_batches.parquet")
    batches.filter(F.col("batch_id") != late).write.parquet(path)
    imports.run_batches_in_order(spark, folder, store, batches_per_step=2, max_steps=1)
    # A stop while the next ledger entry was being written leaves a folder without its marker.
    os.makedirs(os.path.join(store, "ledger", "000002-cut", "_temporary"))
    imports.run_batches_in_order(spark, folder, store)
    batches.filter(F.col("batch_id") == late).write.mode("append").parquet(path)
    got = imports.run_batches_in_order(spark, folder, store)
    assert got.finished and got.steps_run == 1
    whole = imports.run_batches_in_order(spark, sf_small, os.path.join(scratch, "whole"))
    assert bag(got.catalog) == bag(whole.catalog)


def test_rows_without_point_match_single_imports(spark, sf_small, scratch):
    store = os.path.join(scratch, "steps")
    imports.run_batches_in_order(spark, sf_small, store, batches_per_step=1)
    report = {r["batch_id"]: r["rows_without_point"] for r in imports.batch_report(spark, store).collect()}
    store2 = os.path.join(scratch, "all")
    imports.run_batches_in_order(spark, sf_small, store2)
    report2 = {r["batch_id"]: r["rows_without_point"] for r in imports.batch_report(spark, store2).collect()}
    assert report == report2
    first = (spark.read.parquet(os.path.join(sf_small, "import_batches.parquet"))
             .orderBy("submitted_at", "batch_id").first()["batch_id"])
    single = imports.run_import_batch(spark, sf_small, first)
    assert report[first] == single.rows_without_point


def test_erase(spark, sf_small, scratch):
    result = erase.run_erase(spark, sf_small, output=os.path.join(scratch, "erased"))
    stored = read_catalog(spark, os.path.join(sf_small, "partner_catalog.parquet"))
    assert result.catalog.count() + result.removed_rows == stored.count()
    keys = [r["code"] for r in erase.erase_keys(spark, sf_small).collect() if r["code"]]
    assert result.catalog.filter(F.col("code").isin(keys)).count() == 0
    assert result.catalog.filter(F.col("code").isNull()).count() == stored.filter(F.col("code").isNull()).count()
    with pytest.raises(ValueError):
        erase.run_erase(spark, sf_small, ["list.csv"])
    with pytest.raises(FileNotFoundError):
        erase.run_erase(spark, sf_small, catalog_path=os.path.join(scratch, "missing"))


def test_export_round_trip(spark, odd, scratch):
    cat = read_catalog(spark, os.path.join(odd, "partner_catalog.parquet"))
    # Rows made up for the test: every text column once empty and once null.
    texts = [f.name for f in cat.schema if f.dataType.typeName() == "string"]
    row = cat.filter("code is not null").limit(1)
    for c in texts:
        cat = cat.unionByName(row.withColumn(c, F.lit(""))).unionByName(row.withColumn(c, F.lit(None).cast("string")))
    cat = cat.unionByName(row.withColumns({"longitude": F.lit(14.0), "latitude": F.lit(0.0)}))
    assert catalog_text(cat).filter("longitude = '14' and latitude = '0'").count() == 1
    path = export_catalog_sheet(cat, os.path.join(scratch, "sheet"))
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    assert bag(read_catalog_sheet(spark, path)) == bag(cat)
    text = catalog_text(read_catalog_sheet(spark, path))
    assert text.filter(F.col("departments").isNull()).count() == 0
    assert bag(text) == bag(catalog_text(cat))
    assert read_catalog(spark, os.path.join(scratch, "nothing")).count() == 0


def test_key_files(spark, scratch):
    txt = os.path.join(scratch, "keys.txt")
    with open(txt, "wb") as f:
        f.write(b"A B01\r\nC D02 \r\n\r\ne f03")
    got = [r["code"] for r in read_key_file(spark, txt).collect()]
    assert sorted(got) == sorted(["A B01", "C D02 ", "", "e f03"])
    with pytest.raises(ValueError):
        read_key_file(spark, os.path.join(scratch, "keys.TXT"))


def _land(spark, rows, folder, name, files=1):
    spark.createDataFrame(rows, AGREEMENTS).repartition(files).write.parquet(os.path.join(folder, name))


def test_erase_from_key_file(spark, sf_small, scratch):
    codes = [r["code"] for r in read_catalog(spark, os.path.join(sf_small, "partner_catalog.parquet"))
             .filter(F.col("code").isNotNull()).select("code").distinct().limit(3).collect()]
    path = os.path.join(scratch, "vymazat.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\r\n".join(codes + ["", codes[0].lower()]) + "\r\n")
    result = erase.run_erase_file(spark, sf_small, path)
    stored = read_catalog(spark, os.path.join(sf_small, "partner_catalog.parquet"))
    assert result.removed_rows == stored.filter(F.col("code").isin(codes)).count()
    assert result.catalog.filter(F.col("code").isin(codes)).count() == 0


def test_command_line(spark, sf_small, scratch):
    from partnerkit.__main__ import main

    out = main(["import-batch", "--folder", sf_small])
    assert out["rows_without_point"] >= 0 and out["catalog"]
    sheet = main(["export-sheet", "--folder", sf_small, "--catalog", out["catalog"],
                  "--output", os.path.join(scratch, "sheet")])
    assert os.path.isdir(sheet["sheet"])
    table = main(["to-buckets", "--folder", sf_small, "--output", os.path.join(scratch, "buckets")])["catalog"]
    again = main(["import-batch", "--folder", sf_small, "--catalog", table])
    assert bag(read_catalog(spark, table)) == bag(read_catalog(spark, out["catalog"]))
    assert again["catalog"].startswith(table)
