"""Physical plans: no cartesian products or Python evaluation; browsing needs no shuffle."""

import contextlib
import io

import pytest

from partnerkit.operators.facets import browse, markers
from partnerkit.plans import catalog_reports, contract_reports, erase, imports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [
    contract_reports.unregistered_partners, contract_reports.batch_profile, contract_reports.partner_history,
    contract_reports.faculty_partner_overlap, contract_reports.unknown_departments,
    contract_reports.partner_faculty_departments, catalog_reports.catalog_consistency_check,
    catalog_reports.facet_counts, catalog_reports.facet_options, catalog_reports.partners_near_point,
    
    erase.erase_list_misses, imports.consolidate_departments,
    imports.merge_and_label_fields, imports.enrich_coordinates, imports.import_preview,
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_cartesian_products_or_python(spark, sf_small, query):
    plan = plan_text(query(spark, sf_small))
    for word in FORBIDDEN:
        assert word not in plan


@pytest.mark.parametrize("query", [
    contract_reports.unregistered_partners, contract_reports.unknown_field_codes, contract_reports.partner_history,
    contract_reports.top_partners_by_contracts, contract_reports.contract_trend_by_country,
    contract_reports.department_activity], ids=lambda q: q.__name__)
def test_two_counts_do_not_copy_the_contracts(spark, sf_small, query):
    assert "Expand" not in plan_text(query(spark, sf_small))


def test_browse_and_markers_need_no_shuffle(spark, sf_small):
    cat = catalog_reports.catalog(spark, sf_small)
    selection = {"faculty": ["PřF"], "departments": ["KA", "KB"], "country": ["Aldoria"]}
    for df in (browse(cat, selection), markers(cat, selection)):
        plan = plan_text(df)
        assert "Exchange" not in plan
        pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
        assert pushed and "EqualTo(faculty,PřF)" in pushed[0] and "EqualTo(country,Aldoria)" in pushed[0]
