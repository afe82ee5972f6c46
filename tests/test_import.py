"""Import of one batch: the worked example, edge cases and laws."""

import os

from pyspark.sql import functions as F

from partnerkit.plans import imports
from partnerkit.session import new_work_dir
from partnerkit.sources.catalog import read_catalog, read_snapshot
from tests.fixtures import worked_example


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def test_worked_example(spark, scratch):
    folder = worked_example(spark, os.path.join(scratch, "tables"))
    result = imports.run_import_batch(spark, folder, batch_id=1)
    got = rows(result.catalog)
    alpha = [r for r in got if r[0] == "D ALPHA01"]
    assert len(alpha) == 3
    assert {r[10] for r in alpha} == {"Historie", "Matematika", "Software"}
    for r in alpha:
        assert r[1] == "PřF"
        assert r[2] == ("KMA", "KI", "KFY", "KMA")
        assert r[3] == "Alpha" and r[8] == "http://alpha.example"
        assert (r[6], r[7]) == (13.5, 51.0)
        assert r[9] == ("0222", "0541", "0613")
    beta = [r for r in got if r[0] == "E BETA01"]
    assert beta == [("E BETA01", "PřF", ("KMA", "KI", "KFY"), "Beta", "Jaen", "ES", -3.75, 37.75,
                     "https://www.beta.example", ("0533",), "Fyzika")]
    delta = [r for r in got if r[0] == "PL DELTA01"]
    assert delta == [("PL DELTA01", "PřF", (), None, "Krakow", "PL", None, None, None, ("9999",), None)]
    gamma = [r for r in got if r[0] == "F GAMMA01"]
    assert gamma == [("F GAMMA01", "FF", ("KHI",), "Gamma", "Paris", "FR", None, None, None, ("0541",),
                      "Matematika")]
    assert not [r for r in got if r[0] == "I EPS01"]
    assert len(got) == 6
    assert result.rows_without_point == 1
    assert result.skipped_without_code == 0


def test_coordinates_never_mix_and_method(spark, scratch):
    folder = worked_example(spark, os.path.join(scratch, "tables"))
    got = {r["code"]: r for r in imports.enrich_coordinates(spark, folder, 1).collect()}
    assert (got["D ALPHA01"]["place_id"], got["D ALPHA01"]["match_method"]) == (10, "name")
    assert (got["E BETA01"]["place_id"], got["E BETA01"]["match_method"]) == (11, "address")
    assert got["PL DELTA01"]["match_method"] is None and got["PL DELTA01"]["longitude"] is None


def _as_text(spark, snapshot_path):
    """Write a typed snapshot back in the stored text layout, to import onto it."""
    from partnerkit.sources.catalog import catalog_text
    text_path = new_work_dir(spark, "text-catalog")
    catalog_text(read_snapshot(spark, snapshot_path)).write.parquet(text_path)
    return text_path


def test_import_twice_equals_once(spark, sf_small):
    once = imports.run_import_batch(spark, sf_small)
    twice = imports.run_import_batch(spark, sf_small, catalog_path=_as_text(spark, once.path))
    assert rows(twice.catalog) == rows(once.catalog)


def test_other_codes_untouched_and_codes_never_shrink(spark, sf_small):
    stored = read_catalog(spark, os.path.join(sf_small, "partner_catalog.parquet"))
    batch_codes = [r["code"] for r in imports.consolidate_departments(spark, sf_small).collect()]
    new = imports.run_import_batch(spark, sf_small).catalog
    outside = ~F.col("code").isin(batch_codes) | F.col("code").isNull()
    assert rows(stored.filter(outside)) == rows(new.filter(outside))
    stored_lists = {}
    for r in stored.filter(F.col("code").isin(batch_codes)).collect():
        stored_lists.setdefault(r["code"], set()).add(tuple(r["field_codes"]))
    after = {}
    for r in new.filter(F.col("code").isin(batch_codes)).collect():
        after.setdefault(r["code"], set()).add(tuple(r["field_codes"]))
    assert set(after) == set(batch_codes)
    for code, lists in after.items():
        assert len(lists) == 1
        if len(stored_lists.get(code, ())) == 1:
            assert set(next(iter(stored_lists[code]))) <= set(next(iter(lists)))


def test_cancelled_contract_deletes_nothing_and_missing_catalog_starts_empty(spark, scratch):
    folder = worked_example(spark, os.path.join(scratch, "tables"))
    empty = imports.run_import_batch(spark, folder, 1, catalog_path=os.path.join(scratch, "no-catalog"))
    codes = sorted({r["code"] for r in empty.catalog.collect()})
    assert codes == ["D ALPHA01", "E BETA01", "PL DELTA01"]


def test_jobs_chain_on_snapshots(spark, sf_small):
    from partnerkit.plans import erase

    first = imports.run_import_batch(spark, sf_small)
    again = imports.run_import_batch(spark, sf_small, catalog_path=first.path)
    assert rows(again.catalog) == rows(first.catalog)
    erased = erase.run_erase(spark, sf_small, catalog_path=again.path)
    assert erased.catalog.count() + erased.removed_rows == again.catalog.count()
