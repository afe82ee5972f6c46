"""Column expressions and small operators on rows built by the tests."""

from pyspark.sql import functions as F

from partnerkit.functions.text import (clean_label, contract_tokens, decimal_text, ensure_scheme, first_token,
                                       is_live, popup_html, split_list, strip_one_cr)
from partnerkit.operators.contracts import department_roster, expand_wildcard
from partnerkit.operators.facets import browse, facet_filter, facet_options, markers
from partnerkit.schemas import CATALOG


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_live_contracts(spark):
    df = one_col(spark, ["STORNO", None, "storno", "X, STORNO"])
    assert [r[0] for r in df.select(is_live("v")).collect()] == [False, False, True, True]


def test_tokens_and_first_token(spark):
    df = one_col(spark, ["X C1, KMA,KI", "X C1 , všechny katedry", "X C1", "X C1,,KA, ", "A B, C D"])
    got = [r[0] for r in df.select(contract_tokens("v")).collect()]
    assert got == [["KMA", "KI"], ["všechnykatedry"], [], ["KA"], ["CD"]]
    assert [r[0] for r in df.select(first_token("v")).collect()] == ["XC1", "XC1", "XC1", "XC1", "AB"]


def test_split_list(spark):
    df = one_col(spark, ["0541, 0613", "0541,0613", "0122, 0888, ", "", None, "A, B, C"])
    got = [r[0] for r in df.select(split_list("v")).collect()]
    assert got == [["0541", "0613"], ["0541,0613"], ["0122", "0888"], [], [], ["A", "B", "C"]]


def test_clean_label(spark):
    df = one_col(spark, ["Fyzika – Obory J. N.", "Matematika – obory d. n.  ", "Chemie - obory j. n. ",
                         "  Bio – OBORY D. N. ", "Geo – obory d. n. a – obory j. n."])
    got = [r[0] for r in df.select(clean_label("v")).collect()]
    assert got == ["Fyzika", "Matematika", "Chemie - obory j. n.", "  Bio", "Geo  a"]


def test_ensure_scheme(spark):
    df = one_col(spark, ["a.example", "httpd.example", "HTTP://a", None, "https://b.example"])
    got = [r[0] for r in df.select(ensure_scheme("v")).collect()]
    assert got == ["https://a.example", "httpd.example", "https://HTTP://a", None, "https://b.example"]


def test_popup(spark):
    df = spark.createDataFrame([("A & <B>", "http://x"), (None, None)], "u string, w string")
    raw = [r[0] for r in df.select(popup_html("u", "w")).collect()]
    assert raw[0] == "<strong>A & <B></strong><br><a href='http://x' target='_blank'>http://x</a>"
    assert raw[1] == "<strong>None</strong><br><a href='None' target='_blank'>None</a>"
    escaped = [r[0] for r in df.select(popup_html("u", "w", escape=True)).collect()]
    assert escaped[0].startswith("<strong>A &amp; &lt;B&gt;</strong>")
    assert escaped[1] == "<strong></strong><br><a href='' target='_blank'></a>"


def test_decimal_text(spark):
    df = one_col(spark, [1.0e-4, 14.25, -3.75, 1.0e7, 0.0, -0.00012, None, 51.0, 1.5e-10], "double")
    got = [r[0] for r in df.select(decimal_text("v")).collect()]
    assert got == ["0.0001", "14.25", "-3.75", "10000000", "0", "-0.00012", None, "51",
                   "0.00000000015"]
    back = [r[0] for r in df.select(decimal_text("v").cast("double")).collect()]
    assert back == [1.0e-4, 14.25, -3.75, 1.0e7, 0.0, -0.00012, None, 51.0, 1.5e-10]


def test_decimal_text_keeps_its_plan_small(spark):
    df = one_col(spark, [1.0], "double").select(decimal_text("v").alias("t"))
    assert len(df._jdf.queryExecution().analyzed().toString()) < 3000


def test_strip_one_cr(spark):
    df = one_col(spark, ["A B01\r", "A B01 ", "a\r\r", ""])
    assert [r[0] for r in df.select(strip_one_cr("v")).collect()] == ["A B01", "A B01 ", "a\r", ""]


def test_roster_and_wildcard(spark):
    units = spark.createDataFrame(
        [(1, "KX", "Katedra X", "K", "F1", 2), (2, "KY", "katedra y", "K", "F1", 1),
         (3, "KZ", "KATEDRA Z", "K", "F1", 0), (4, "CE", "Centrum", "K", "F1", 3), (5, "KU", "Katedra U", "U", "F1", 4),
         (6, "KN", None, "K", "F1", 5)],
        "unit_id long, abbr string, name string, unit_type string, faculty string, position int")
    roster = {r["faculty"]: r["roster"] for r in department_roster(units).collect()}
    assert roster == {"F1": ["KY", "KX"]}
    df = spark.createDataFrame([("a", "F1", ["všechnykatedry"]), ("b", "F1", ["všechnykatedry", "KA"]),
                                ("c", "F2", ["všechnykatedry"]), ("d", "F1", [])],
                               "code string, faculty string, departments array<string>")
    rosters = spark.createDataFrame([("F1", ["KY", "KX"]), ("F2", [])], "faculty string, roster array<string>")
    got = {r["code"]: r["departments"] for r in expand_wildcard(df, rosters).collect()}
    assert got == {"a": ["KY", "KX"], "b": ["všechnykatedry", "KA"], "c": [], "d": []}


def catalog_rows(spark, rows):
    return spark.createDataFrame(rows, CATALOG)


def test_facet_filter_and_options(spark):
    cat = catalog_rows(spark, [
        ("A", "a", ["K1"], "U", "c", "Z", 1.0, 2.0, "u", ["1"], "f"),
        ("B", None, [], "U", "c", "a", None, None, None, ["2"], None),
        ("C", "Č", ["K2", "K1"], "U", "c", "Č", 3.0, 4.0, "u", [], "g"),
        ("D", "Z", ["K2"], "U", "c", None, 5.0, 6.0, "u", [], "f"),
    ])
    assert facet_filter(cat, None).count() == 4
    assert facet_filter(cat, {"faculty": [], "nope": ["x"]}).count() == 4
    assert facet_filter(cat, {"faculty": ["---"]}).count() == 0
    assert sorted(r.code for r in facet_filter(cat, {"departments": ["K1"], "country": ["Z", "Č"]}).collect()) == [
        "A", "C"]
    opts = facet_options(cat).filter(F.col("facet") == "faculty").orderBy("position").collect()
    assert [r.value for r in opts] == ["---", "Z", "a", "Č", None]
    deps = facet_options(cat).filter(F.col("facet") == "departments").orderBy("position").collect()
    assert [r.value for r in deps] == ["---", "K1", "K2", None]
    assert browse(cat, {"faculty": ["a"]}).columns == [
        "faculty", "departments", "university", "field_codes", "field_name", "country", "url", "code"]
    m = markers(cat, {"departments": ["K2"]}).collect()
    assert sorted(r.code for r in m) == ["C", "D"] and {r.color for r in m} == {"pink"}


def test_wildcard_per_token_and_all_contract_fields(spark):
    from partnerkit.operators.contracts import consolidate

    df = spark.createDataFrame([("a", "F1", ["všechnykatedry", "KX", "KA"]), ("b", "F1", ["KA", "všechnykatedry"]),
                                ("c", "F2", ["všechnykatedry"])],
                               "code string, faculty string, departments array<string>")
    rosters = spark.createDataFrame([("F1", ["KY", "KX"]), ("F2", [])], "faculty string, roster array<string>")
    got = {r["code"]: r["departments"] for r in expand_wildcard(df, rosters, per_token=True).collect()}
    assert got == {"a": ["KY", "KX", "KA"], "b": ["KA", "KY", "KX"], "c": []}
    live = spark.createDataFrame(
        [(1, 1, 2, "P", "X", "Y", "0541, 0613", "P, KA"), (1, 2, 3, "P", "X", "Y", "0533, 0541", "P, KB"),
         (1, 2, 3, "P", "X", "Y", "0533, 0541", "P, KB")],
        "batch_id long, contract_id long, row_no int, code string, city string, country string, "
        "field_codes string, fullname string")
    one = consolidate(live).first()
    assert (one["contract_id"], one["field_codes"], one["departments"]) == (1, "0541, 0613", ["KA", "KB"])
    every = consolidate(live, all_contracts=True).first()
    assert every["field_codes"] == "0533, 0541, 0613"
