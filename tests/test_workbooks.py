"""Workbook and delimited-list sources."""

import os

import pytest

from partnerkit import constants as C
from partnerkit.sources.keylists import read_key_file
from partnerkit.sources.workbooks import (read_contract_workbooks, read_department_list, read_registry_workbooks,
                                          read_workbooks)
from tests.xlsx import write_xlsx

HEADER = list(C.CONTRACT_HEADERS)


def test_contract_workbooks(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    # Partner codes and names are made up for the test.
    write_xlsx(os.path.join(folder, "smlouvy_a.xlsx"), HEADER, [
        ["D ALPHA01", "Alpha Uni", "Berlín", "Německo", "0541, 0613", "D ALPHA01, KMA, KI"],
        ["E BETA01 ", None, "Jaén", "Španělsko", "0533", "STORNO"],
        [None, "No code", None, None, 541, None],
    ])
    write_xlsx(os.path.join(folder, "smlouvy_b.xlsx"), HEADER[::-1], [
        ["PL DELTA01", "0000", "Polsko", "Kraków", "Delta & Co", "PL DELTA01"],
    ])
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a workbook")
    rows = read_contract_workbooks(spark, folder, batch_id=7).collect()
    by_file = sorted((r.source_file, r.row_no, r.code, r.supplied_name, r.city, r.country, r.field_codes, r.fullname)
                     for r in rows)
    assert by_file == [
        ("smlouvy_a.xlsx", 2, "D ALPHA01", "Alpha Uni", "Berlín", "Německo", "0541, 0613", "D ALPHA01, KMA, KI"),
        ("smlouvy_a.xlsx", 3, "E BETA01 ", None, "Jaén", "Španělsko", "0533", "STORNO"),
        ("smlouvy_a.xlsx", 4, None, "No code", None, None, "541", None),
        ("smlouvy_b.xlsx", 2, "PL DELTA01", "Delta & Co", "Kraków", "Polsko", "0000", "PL DELTA01"),
    ]
    assert len({r.contract_id for r in rows}) == 4
    assert {(r.source_file, r.batch_id) for r in rows} == {("smlouvy_a.xlsx", 7), ("smlouvy_b.xlsx", 8)}


def test_registry_and_key_workbooks(spark, scratch):
    reg = write_xlsx(os.path.join(scratch, "url_gen.xlsx"), list(C.REGISTRY_HEADERS),
                     [["D ALPHA01", "Alpha", "www.alpha.example", "Main 1", "Berlin", "DE"]])
    got = read_registry_workbooks(spark, reg).collect()
    assert [tuple(r) for r in got] == [("D ALPHA01", "Alpha", "www.alpha.example", "Main 1", "Berlin", "DE")]
    keys = write_xlsx(os.path.join(scratch, "vymazat.xlsx"), ["Poznámka", C.KEY_LIST_HEADER],
                      [["x", "D ALPHA01"], ["y", "e beta01"]])
    assert sorted(r.code for r in read_key_file(spark, keys).collect()) == ["D ALPHA01", "e beta01"]
    with pytest.raises(Exception, match="vymazat.xlsx has no column 'missing'"):
        read_workbooks(spark, keys, ["missing"]).collect()


def test_department_list(spark, scratch):
    path = os.path.join(scratch, "units.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("zkratka;nazev;typ\nKMA;Katedra matematiky;K\nKFY ;katedra fyziky;K\nCI;Centrum;K\n")
    rows = read_department_list(spark, path, "PřF").orderBy("position").collect()
    assert [(r.abbr, r.name, r.faculty, r.unit_type, r.position) for r in rows] == [
        ("KMA", "Katedra matematiky", "PřF", "K", 1), ("KFY ", "katedra fyziky", "PřF", "K", 2),
        ("CI", "Centrum", "PřF", "K", 3)]


def test_import_workbook_under_faculty(spark, scratch):
    from partnerkit.plans.imports import run_import_batch, run_import_workbooks
    from tests.fixtures import worked_example

    folder = worked_example(spark, os.path.join(scratch, "tables"))
    books = os.path.join(scratch, "upload")
    os.makedirs(books)
    # The same contracts as the worked example, as a faculty would upload them (made up for the test).
    write_xlsx(os.path.join(books, "smlouvy.xlsx"), HEADER, [
        ["D ALPHA01", "alpha", "Berlin", "DE", "0541, 0613", "D ALPHA01, KMA, KI"],
        ["D ALPHA01", "alpha", "Berlin", "DE", "0533", "D ALPHA01, KFY,KMA"],
        ["E BETA01", "beta", "Jaen", "ES", "0533", "E BETA01, všechny katedry"],
        ["F GAMMA01", "gamma", "Paris", "FR", "0541", "STORNO"],
        ["PL DELTA01", "delta", "Krakow", "PL", "9999", "PL DELTA01"],
        ["I EPS01", "eps", "Roma", "IT", "0541", None],
    ])
    from_books = run_import_workbooks(spark, folder, books, "PřF")
    from_table = run_import_batch(spark, folder, 1)

    def bag(df):
        return sorted(repr(tuple(tuple(v) if isinstance(v, list) else v for v in r)) for r in df.collect())

    assert bag(from_books.catalog) == bag(from_table.catalog)
    assert from_books.rows_without_point == from_table.rows_without_point == 1


def test_import_and_browse_from_files_only(spark, scratch):
    from partnerkit.__main__ import main
    from partnerkit.plans.imports import run_import_batch
    from partnerkit.sources.catalog import read_catalog
    from partnerkit.sources.tables import read_table
    from tests.fixtures import worked_example

    folder = worked_example(spark, os.path.join(scratch, "tables"))

    def book(table, headers):
        rows = read_table(spark, folder, table).select(*headers.values()).collect()
        return write_xlsx(os.path.join(scratch, f"{table}.xlsx"), list(headers), [list(r) for r in rows])

    def text(table, header, columns, condition="true"):
        path = os.path.join(scratch, f"{table}.csv")
        rows = read_table(spark, folder, table).filter(condition).select(*columns).collect()
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join([";".join(header), *(";".join("" if v is None else str(v) for v in r) for r in rows)]))
        return path

    places = read_table(spark, folder, "places").columns
    out = main(["import-files", "--workbooks", book("agreements", C.CONTRACT_HEADERS), "--faculty", "PřF",
                "--registry", book("institutions", C.REGISTRY_HEADERS), "--labels", book("field_labels", C.FIELD_LABEL_HEADERS),
                "--catalog", book("partner_catalog", C.CATALOG_HEADERS), "--places", text("places", places, places),
                "--departments", text("org_units", C.DEPARTMENT_LIST_HEADERS, C.DEPARTMENT_LIST_HEADERS.values(), "unit_type = 'K'")])
    got, want = read_catalog(spark, out["catalog"]), run_import_batch(spark, folder, 1)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.catalog.collect()))
    assert out["rows_without_point"] == want.rows_without_point
    for command, n in (("browse", got.filter("faculty = 'PřF'").count()),
                       ("markers", got.filter("faculty = 'PřF' and longitude is not null").count())):
        made = main([command, "--catalog", out["catalog"], "--choose", "faculty=PřF", "--output", os.path.join(scratch, command)])
        assert spark.read.json(made["rows"]).count() == n > 0
    made = main(["choices", "--catalog", out["catalog"], "--output", os.path.join(scratch, "choices")])
    assert spark.read.json(made["rows"]).filter("value = '---'").count() == 4


def test_two_workbooks_with_one_partner(spark, scratch):
    from partnerkit.plans.imports import run_import_workbooks
    from tests.fixtures import worked_example

    folder = worked_example(spark, os.path.join(scratch, "tables"))
    books = os.path.join(scratch, "upload")
    os.makedirs(books)
    # Two uploads made up for the test; the second one is later by path.
    write_xlsx(os.path.join(books, "a.xlsx"), HEADER, [["D ALPHA01", "alpha", "Berlin", "DE", "0541", "D ALPHA01, KI"],
                                                       [None, "x", None, None, None, "x"]])
    write_xlsx(os.path.join(books, "b.xlsx"), HEADER, [["D ALPHA01", "alpha", "Berlin", "DE", "0533", "D ALPHA01, KMA"],
                                                       [None, "y", None, None, None, "y"]])
    result = run_import_workbooks(spark, folder, books, "PřF")
    rows = result.catalog.filter("code = 'D ALPHA01'").collect()
    assert {tuple(r.departments) for r in rows} == {("KMA",)}
    assert {"0541", "0533"} <= set(rows[0].field_codes)
    assert result.skipped_without_code == 2
