"""Properties of the facet filter on generated catalogs, against a direct evaluation in Python."""

from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from partnerkit.operators.facets import facet_filter
from partnerkit.schemas import CATALOG

VALUES = st.sampled_from(["A", "a", "Č", "Z ", "---", ""])
ROW = st.tuples(st.one_of(st.none(), VALUES), st.lists(VALUES, max_size=3), st.one_of(st.none(), VALUES))
SELECTION = st.dictionaries(st.sampled_from(["faculty", "departments", "country", "unknown"]),
                            st.lists(VALUES, max_size=2), max_size=3)


def passes(row, selection):
    faculty, departments, country = row
    for column, chosen in selection.items():
        if not chosen or column == "unknown":
            continue
        if column == "departments":
            if not any(d in chosen for d in departments):
                return False
        else:
            value = faculty if column == "faculty" else country
            if value is None or value not in chosen:
                return False
    return True


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=8), selection=SELECTION)
def test_filter_matches_direct_evaluation(spark, rows, selection):
    data = [(str(i), f, d, None, None, c, None, None, None, [], None) for i, (f, d, c) in enumerate(rows)]
    df = spark.createDataFrame(data, CATALOG)
    got = sorted(int(r.code) for r in facet_filter(df, selection).collect())
    want = [i for i, row in enumerate(rows) if passes(row, selection)]
    assert got == want
    assert facet_filter(df.repartition(3), selection).count() == len(want)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=40))
def test_decimal_text_reads_back_exactly(spark, values):
    from pyspark.sql import functions as F

    from partnerkit.functions.text import decimal_text
    from partnerkit.sources.catalog import number_or_null

    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", decimal_text("v").alias("t")).select(
        "v", "t", number_or_null("t").alias("back")).collect()
    for r in rows:
        assert "E" not in r["t"] and "e" not in r["t"]
        assert r["back"] == r["v"]
    assert df.select(F.lit(1)).count() == len(values)


TOKEN = st.sampled_from(["KA", "K B", "", " ", "všechny katedry", "KA ", "storno"])
CONTRACT = st.tuples(st.sampled_from(["P1", "P2", "p1"]), st.integers(1, 6),
                     st.one_of(st.none(), st.just("STORNO"), st.lists(TOKEN, max_size=3)),
                     st.sampled_from(["0541, 0613", "0541,0613", "", None]))


def expected_partners(contracts, roster):
    by_id = {}
    for cid, (code, row_no, name, fields) in enumerate(contracts, start=1):
        by_id.setdefault(cid, (code, row_no, name, fields))
    out = {}
    for cid, (code, row_no, name, fields) in sorted(by_id.items()):
        if name is None or name == "STORNO":
            continue
        tokens = [t for t in name.replace(" ", "").split(",")[1:] if t != ""]
        out.setdefault(code, []).append((row_no, cid, tokens, fields))
    result = {}
    for code, items in out.items():
        items.sort(key=lambda x: (x[0], x[1]))
        deps = [t for _, _, tokens, _ in items for t in tokens]
        if deps == ["všechnykatedry"]:
            deps = list(roster)
        chosen = min(items, key=lambda x: x[1])
        result[code] = (chosen[1], chosen[3], deps)
    return result


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(contracts=st.lists(CONTRACT, min_size=1, max_size=10), copies=st.lists(st.integers(0, 9), max_size=3))
def test_consolidation_matches_direct_evaluation(spark, contracts, copies):
    from partnerkit.operators.contracts import consolidate, expand_wildcard, live_contracts

    rows = []
    for cid, (code, row_no, tokens, fields) in enumerate(contracts, start=1):
        name = tokens if tokens is None or isinstance(tokens, str) else ", ".join([code] + tokens)
        rows.append((1, cid, row_no, code, fields, name))
    rows += [rows[i] for i in copies if i < len(rows)]
    df = spark.createDataFrame(rows, "batch_id long, contract_id long, row_no int, code string, "
                                     "field_codes string, fullname string").withColumn("city", F.lit(None).cast("string")) \
        .withColumn("country", F.lit(None).cast("string")).withColumn("faculty", F.lit("F1"))
    rosters = spark.createDataFrame([("F1", ["KX", "KY"])], "faculty string, roster array<string>")
    cons = consolidate(live_contracts(df)).withColumn("faculty", F.lit("F1"))
    got = {r["code"]: (r["contract_id"], r["field_codes"], r["departments"])
           for r in expand_wildcard(cons, rosters).collect()}
    named = [(code, row_no, name, fields) for (_, _, row_no, code, fields, name) in rows[:len(contracts)]]
    assert got == expected_partners(named, ["KX", "KY"])


IMPORT_CONTRACT = st.tuples(st.sampled_from(["D ALPHA01", "E BETA01", "PL DELTA01", "d alpha01"]),
                            st.one_of(st.none(), st.just("STORNO"),
                                      st.lists(st.sampled_from(["KMA", "KI", "všechny katedry", ""]), max_size=2)),
                            st.sampled_from(["0541, 0613", "0533", "0222,0541", "", None]))


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(contracts=st.lists(IMPORT_CONTRACT, min_size=1, max_size=6))
def test_import_laws(spark, contracts):
    import os
    import tempfile
    from collections import Counter

    from partnerkit.plans import imports
    from partnerkit.schemas import AGREEMENTS
    from partnerkit.sources.catalog import read_catalog
    from tests.fixtures import ts, worked_example

    folder = worked_example(spark, tempfile.mkdtemp(prefix="partnerkit-law-") + "/tables")
    rows = []
    for cid, (code, tokens, fields) in enumerate(contracts, start=1):
        name = tokens if tokens is None or isinstance(tokens, str) else ", ".join([code] + tokens)
        rows.append((cid, 1, "w.xlsx", cid + 1, code, None, "C", "X", fields, name, ts(2)))
    agreements = os.path.join(folder, "agreements.parquet")
    spark.createDataFrame(rows, AGREEMENTS).coalesce(1).write.mode("overwrite").parquet(agreements)

    def bag(df):
        return Counter(repr(tuple(tuple(v) if isinstance(v, list) else v for v in r)) for r in df.collect())

    stored = read_catalog(spark, os.path.join(folder, "partner_catalog.parquet"))
    once = imports.run_import_batch(spark, folder, 1)
    twice = imports.run_import_batch(spark, folder, 1, catalog_path=once.path)
    assert bag(twice.catalog) == bag(once.catalog)
    named = {c for c, t, _ in contracts if t is not None and t != "STORNO"}
    untouched = F.col("code").isNull() | ~F.col("code").isin(list(named) or ["-"])
    assert bag(once.catalog.filter(untouched)) == bag(stored.filter(untouched))
    before = {r["code"]: set(r["field_codes"]) for r in stored.collect() if r["code"]}
    for r in once.catalog.collect():
        if r["code"] in named and r["code"] in before:
            assert before[r["code"]] <= set(r["field_codes"])


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(picks=st.lists(st.integers(0, 40), max_size=6), variants=st.lists(st.sampled_from(["", " ", "\r", "x"]),
                                                                         max_size=3))
def test_erase_laws(spark, sf_small, picks, variants):
    import os

    from partnerkit.plans import erase
    from partnerkit.sources.catalog import read_catalog

    stored = read_catalog(spark, os.path.join(sf_small, "partner_catalog.parquet"))
    codes = sorted({r["code"] for r in stored.select("code").collect() if r["code"]})
    keys = [codes[i % len(codes)] for i in picks] + [codes[0] + v for v in variants]
    key_df = spark.createDataFrame([(k,) for k in keys], "code string")
    once = erase.run_erase(spark, sf_small, keys=key_df)
    assert once.catalog.count() + once.removed_rows == stored.count()
    twice = erase.run_erase(spark, sf_small, catalog_path=once.path, keys=key_df)
    assert twice.removed_rows == 0 and twice.catalog.count() == once.catalog.count()
    exact = set(keys) - {""}
    assert once.removed_rows == stored.filter(F.col("code").isin(list(exact) or ["-"])).count()
