"""Reports without reference SQL, checked against brute-force computations in Python."""

import math
import os
from collections import defaultdict

from partnerkit.plans import catalog_reports, contract_reports, imports
from partnerkit.schemas import AGREEMENTS
from partnerkit.sources.catalog import read_catalog


def agreements(spark, folder):
    return spark.read.schema(AGREEMENTS).parquet(os.path.join(folder, "agreements.parquet")).collect()


def live(r):
    return r["code"] is not None and r["fullname"] is not None and r["fullname"] != "STORNO"


def test_approx_partners_per_country(spark, sf001):
    exact, rows = defaultdict(set), defaultdict(int)
    for r in agreements(spark, sf001):
        if r["code"] is not None:
            exact[r["country"]].add(r["code"])
            rows[r["country"]] += 1
    got = {r["country"]: r for r in contract_reports.approx_partners_per_country(spark, sf001).collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[c]["partners_estimate"] - len(v)) <= 0.05 * len(v) for c, v in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(got[c]["partners_estimate"] >= 1 and got[c]["rows"] == rows[c] for c in exact)


def test_approx_contract_count_quantiles(spark, sf001):
    per_code = defaultdict(set)
    for r in agreements(spark, sf001):
        if live(r):
            per_code[r["code"]].add(r["contract_id"])
    counts = sorted(len(v) for v in per_code.values())
    n = len(counts)
    got = {r["q"]: r for r in contract_reports.approx_contract_count_quantiles(spark, sf001).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 1.0]
    for q, r in got.items():
        assert r["partners"] == n
        target = math.ceil(q * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == r["value"]]
        assert any(abs(rank - target) <= 0.01 * n for rank in ranks), (q, r["value"])
    assert got[1.0]["value"] == counts[-1]


def test_partner_faculty_departments(spark, sf_small):
    got = contract_reports.partner_faculty_departments(spark, sf_small).collect()
    batches = {r["batch_id"]: r for r in spark.read.parquet(os.path.join(sf_small, "import_batches.parquet")).collect()}
    latest = {}
    for r in agreements(spark, sf_small):
        if live(r):
            b = batches[r["batch_id"]]
            key = (r["code"], b["faculty"])
            if key not in latest or (b["submitted_at"], b["batch_id"]) > latest[key]:
                latest[key] = (b["submitted_at"], b["batch_id"])
    assert {(r["code"], r["faculty"]): r["batch_id"] for r in got} == {k: v[1] for k, v in latest.items()}
    per_batch = {}
    for bid in {r["batch_id"] for r in got}:
        for c in imports.consolidate_departments(spark, sf_small, bid).collect():
            per_batch[(bid, c["code"])] = c["departments"]
    for r in got:
        assert r["departments"] == per_batch[(r["batch_id"], r["code"])]


def test_catalog_partners(spark, odd):
    rows = read_catalog(spark, os.path.join(odd, "partner_catalog.parquet")).collect()
    by_code = defaultdict(list)
    for r in rows:
        if r["code"] is not None:
            by_code[r["code"]].append(r)
    got = {r["code"]: r for r in catalog_reports.catalog_partners(spark, odd).collect()}
    assert set(got) == set(by_code)
    cols = ["faculty", "departments", "university", "country", "url", "longitude", "latitude", "field_codes"]
    for code, rs in by_code.items():
        g = got[code]
        assert g["rows"] == len(rs)
        assert g["field_names"] == sorted({r["field_name"] for r in rs if r["field_name"] is not None})
        assert any(all(g[c] == r[c] for c in cols) for r in rs)
