"""Contract rows: liveness, consolidation per partner and the department roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerkit import constants as C
from partnerkit.functions.text import contract_tokens, empty_list, is_live, join_list, split_list



def live_contracts(agreements: DataFrame) -> DataFrame:
    """Contract rows with a partner code whose internal name is neither null nor the cancel marker.

    Copies of a row (equal ``contract_id``) are not removed here; consumers either
    count distinct ``contract_id`` or collect sets, which is cheaper than a separate
    shuffle on ``contract_id``.
    """
    return agreements.filter(F.col("code").isNotNull() & is_live("fullname"))


def department_roster(org_units: DataFrame) -> DataFrame:
    """Per faculty, the ordered department abbreviations that expand the wildcard.

    Units of type ``K`` whose name contains ``Katedra`` or ``katedra`` (so
    ``KATEDRA``, ``Centrum`` and null names are left out), ordered by position.
    """
    units = org_units.filter((F.col("unit_type") == C.DEPARTMENT_UNIT_TYPE)
                             & F.col("name").rlike(C.DEPARTMENT_NAME_PATTERN))
    ordered = F.array_sort(F.collect_list(F.struct("position", "unit_id", "abbr")))
    return (units.groupBy("faculty").agg(ordered.alias("_units"))
            .select("faculty", F.transform("_units", lambda u: u["abbr"]).alias("roster")))


def roster_for(faculties: DataFrame, org_units: DataFrame) -> DataFrame:
    """Roster of every faculty in ``faculties`` (an empty array for a faculty without one).

    The unit table is fixed in size (the university's own units), so it is broadcast.
    """
    roster = department_roster(org_units)
    return (faculties.select("faculty").distinct()
            .join(F.broadcast(roster), "faculty", "left")
            .select("faculty", F.coalesce("roster", empty_list()).alias("roster")))


def consolidate(live: DataFrame, keys: tuple[str, ...] = ("batch_id",), all_contracts: bool = False) -> DataFrame:
    """Merge live contracts into one row per ``keys`` + partner code.

    ``departments`` holds the department tokens of all the partner's contracts,
    ordered by row number then token position, repeats kept. The chosen contract is
    the one with the lowest ``contract_id``; its city, country and field-code text
    come along verbatim. Copies of a contract row count once (set semantics on the
    contract id). The contracts of a batch often lie together in one file, so they
    are dealt out by the grouping key before any work is done on them.

    With ``all_contracts`` the field-code text is the distinct codes of every live
    contract of the partner (joined with ", ") instead of the chosen contract's.
    """
    chosen = F.min_by(F.struct("contract_id", "city", "country", "field_codes"), "contract_id")
    aggs = [chosen.alias("_c"), F.collect_set(F.struct("row_no", "contract_id", "fullname")).alias("_n")]
    if all_contracts:
        aggs.append(F.array_sort(F.array_distinct(F.flatten(F.collect_set(split_list("field_codes")))))
                    .alias("_all"))
    parts = F.array_sort(F.array_distinct(F.transform("_n", lambda n: F.struct(
        n["row_no"].alias("row_no"), n["contract_id"].alias("contract_id"), contract_tokens(n["fullname"]).alias("tokens")))))
    grouped = live.repartition(*keys, "code").groupBy(*keys, "code").agg(*aggs).withColumn("_p", parts)
    codes = join_list("_all").alias("field_codes") if all_contracts else F.col("_c.field_codes")
    return grouped.select(
        *keys, "code", "_c.contract_id", "_c.city", "_c.country", codes,
        F.flatten(F.transform("_p", lambda p: p["tokens"])).alias("departments"))


def expand_wildcard(df: DataFrame, rosters: DataFrame, faculty_col: str = "faculty",
                    per_token: bool = False) -> DataFrame:
    """Replace a department list that is exactly ``[všechnykatedry]`` by the faculty's roster.

    Beside another token, or repeated, the wildcard stays as text. With ``per_token``
    every wildcard token is replaced by the roster wherever it stands, and repeated
    departments are then kept once (first occurrence).
    """
    deps = F.col("departments")
    lone = (F.size(deps) == 1) & (F.element_at(deps, 1) == F.lit(C.ALL_DEPARTMENTS))
    r = rosters.select(F.col("faculty").alias("_rf"), F.col("roster").alias("_roster"))
    out = df.join(F.broadcast(r), F.col(faculty_col) == F.col("_rf"), "left")
    roster = F.coalesce("_roster", empty_list())
    if per_token:
        each = F.flatten(F.transform(deps, lambda d: F.when(d == F.lit(C.ALL_DEPARTMENTS), roster)
                                     .otherwise(F.array(d))))
        expanded = F.array_distinct(each).alias("departments")
    else:
        expanded = F.when(lone, roster).otherwise(deps).alias("departments")
    return out.select(*[expanded if c == "departments" else F.col(c) for c in df.columns])
