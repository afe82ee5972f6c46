"""Reports over submitted contracts and batches.

Counts treat copies of a contract row (equal ``contract_id``) as one contract. A
live contract has an internal name that is neither null nor exactly ``STORNO``.
Each report is one lazy plan; aggregation happens per key with map-side partial
aggregation, and small dimension tables (batches, units) join after the contract
rows have been reduced.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partnerkit import constants as C
from partnerkit.functions.text import contract_tokens, first_token, is_live, normalize_code, split_list, strip_spaces
from partnerkit.functions.time import micros_between, utc_year
from partnerkit.operators.contracts import department_roster, live_contracts, roster_for
from partnerkit.plans.imports import batch_partners
from partnerkit.sources.catalog import READ_CATALOG_SQL, read_catalog
from partnerkit.sources.tables import Tables

LIVE_SQL = "fullname IS NOT NULL AND fullname <> 'STORNO'"


def distinct_contracts(agreements: DataFrame, *columns: str) -> DataFrame:
    """One row per contract id with the given columns.

    Copies of a contract row are identical, so a plain ``distinct`` over the needed
    columns removes them; unlike keeping the first row per id, that aggregates by
    hashing instead of sorting.
    """
    cols = ["contract_id", *[c for c in columns if c != "contract_id"]]
    return agreements.select(*cols).distinct()


# ----------------------------------------------------------------------------------------------

def unregistered_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Contract partner codes the registry does not know (exact compare), with their activity."""
    t = Tables(spark, folder)
    per_batch = t.agreements.filter(F.col("code").isNotNull()).groupBy("code", "batch_id").agg(
        F.count_distinct("contract_id").alias("n"),
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    per_code = per_batch.groupBy("code").agg(
        F.sum("n").alias("contracts"), F.count("batch_id").alias("batches"),
        F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at"))
    return per_code.join(t.institutions.select("code"), "code", "left_anti")


UNREGISTERED_PARTNERS_SQL = """
SELECT code, count(DISTINCT contract_id) AS contracts, count(DISTINCT batch_id) AS batches,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM agreements a
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM institutions i WHERE i.code = a.code)
GROUP BY code
"""


def unknown_field_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Study-field codes on contracts that the classification lacks."""
    t = Tables(spark, folder)
    pieces = t.agreements.select("contract_id", "code", F.explode(split_list("field_codes")).alias("field_code"))
    unknown = pieces.join(F.broadcast(t.field_labels.select("field_code")), "field_code", "left_anti")
    per_partner = unknown.groupBy("field_code", "code").agg(F.count_distinct("contract_id").alias("n"))
    return per_partner.groupBy("field_code").agg(F.sum("n").alias("contracts"), F.count("code").alias("partners"))


UNKNOWN_FIELD_CODES_SQL = """
WITH p AS (
  SELECT contract_id, code, unnest(string_split(field_codes, ', ')) AS field_code
  FROM agreements WHERE field_codes IS NOT NULL)
SELECT field_code, count(DISTINCT contract_id) AS contracts, count(DISTINCT code) AS partners
FROM p
WHERE field_code <> '' AND field_code NOT IN (SELECT field_code FROM field_labels)
GROUP BY field_code
"""


def batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per submitted batch: contracts, cancellations, missing keys and names, partners, wildcard use."""
    t = Tables(spark, folder)
    c = distinct_contracts(t.agreements, "batch_id", "code", "fullname")
    live = is_live("fullname")
    wildcard = live & F.array_contains(contract_tokens("fullname"), C.ALL_DEPARTMENTS)
    per_batch = c.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("fullname") == C.CANCELLED).alias("cancelled"),
        F.count_if(F.col("fullname").isNull()).alias("no_fullname"),
        F.count_if(F.col("code").isNull()).alias("no_code"),
        F.count_distinct(F.when(live, F.col("code"))).alias("partners"),
        F.count_if(wildcard).alias("wildcard"))
    out = t.import_batches.select("batch_id", "faculty").join(per_batch, "batch_id", "left")
    counts = ["contracts", "cancelled", "no_fullname", "no_code", "partners", "wildcard"]
    return out.select("batch_id", "faculty", *[F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in counts])


BATCH_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT ON (contract_id) * FROM agreements),
s AS (
  SELECT batch_id, count(*) AS contracts,
         count(*) FILTER (WHERE fullname = 'STORNO') AS cancelled,
         count(*) FILTER (WHERE fullname IS NULL) AS no_fullname,
         count(*) FILTER (WHERE code IS NULL) AS no_code,
         count(DISTINCT code) FILTER (WHERE fullname IS NOT NULL AND fullname <> 'STORNO') AS partners,
         count(*) FILTER (WHERE fullname IS NOT NULL AND fullname <> 'STORNO'
            AND list_contains(string_split(replace(fullname, ' ', ''), ',')[2:], 'všechnykatedry')) AS wildcard
  FROM c GROUP BY batch_id)
SELECT b.batch_id, b.faculty, coalesce(contracts, 0) AS contracts, coalesce(cancelled, 0) AS cancelled,
       coalesce(no_fullname, 0) AS no_fullname, coalesce(no_code, 0) AS no_code,
       coalesce(partners, 0) AS partners, coalesce(wildcard, 0) AS wildcard
FROM import_batches b LEFT JOIN s USING (batch_id)
"""


def faculty_takeover_report(spark: SparkSession, folder: str) -> DataFrame:
    """Partners with live contracts under two or more faculties, and the faculty imported last."""
    t = Tables(spark, folder)
    per_batch = (live_contracts(t.agreements).select("code", "batch_id").distinct()
                 .join(t.import_batches.select("batch_id", "faculty", "submitted_at"), "batch_id"))
    g = per_batch.groupBy("code").agg(
        F.array_sort(F.collect_set("faculty")).alias("faculties"),
        F.max_by("faculty", F.struct("submitted_at", "batch_id")).alias("last_faculty"),
        F.count_distinct("batch_id").alias("batches"))
    return g.filter(F.size("faculties") >= 2)


FACULTY_TAKEOVER_REPORT_SQL = f"""
WITH l AS (
  SELECT DISTINCT a.code, a.batch_id, b.faculty, b.submitted_at
  FROM agreements a JOIN import_batches b USING (batch_id)
  WHERE a.code IS NOT NULL AND {LIVE_SQL})
SELECT code, list_sort(list_distinct(list(faculty))) AS faculties,
       arg_max(faculty, (submitted_at, batch_id)) AS last_faculty,
       count(DISTINCT batch_id) AS batches
FROM l GROUP BY code HAVING count(DISTINCT faculty) >= 2
"""


def contract_code_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Live contracts whose internal name does not start with their own partner code."""
    t = Tables(spark, folder)
    c = live_contracts(t.agreements).select("contract_id", "batch_id", "code",
                                            first_token("fullname").alias("first_token"))
    return c.filter(F.col("first_token") != strip_spaces("code")).distinct()


CONTRACT_CODE_MISMATCH_SQL = f"""
SELECT DISTINCT contract_id, batch_id, code, split_part(replace(fullname, ' ', ''), ',', 1) AS first_token
FROM agreements
WHERE code IS NOT NULL AND {LIVE_SQL}
  AND split_part(replace(fullname, ' ', ''), ',', 1) <> replace(code, ' ', '')
"""


def partner_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's contracts, live contracts, batches, faculties and submission span.

    Contracts are first reduced to one row per (partner, batch), so the batch table
    joins a small intermediate instead of every contract row.
    """
    t = Tables(spark, folder)
    c = distinct_contracts(t.agreements.filter(F.col("code").isNotNull()), "code", "batch_id", "fullname")
    per_batch = c.groupBy("code", "batch_id").agg(
        F.count("contract_id").alias("n"), F.count(F.when(is_live("fullname"), F.col("contract_id"))).alias("n_live"))
    j = per_batch.join(t.import_batches.select("batch_id", "faculty", "submitted_at"), "batch_id", "left")
    return j.groupBy("code").agg(
        F.sum("n").cast("long").alias("contracts"), F.sum("n_live").cast("long").alias("live"),
        F.count(F.lit(1)).alias("batches"), F.array_sort(F.collect_set("faculty")).alias("faculties"),
        F.min("submitted_at").alias("first_submitted_at"), F.max("submitted_at").alias("last_submitted_at"))


PARTNER_HISTORY_SQL = f"""
SELECT a.code, count(DISTINCT a.contract_id) AS contracts,
       count(DISTINCT a.contract_id) FILTER (WHERE {LIVE_SQL}) AS live,
       count(DISTINCT a.batch_id) AS batches,
       coalesce(list_sort(list_distinct(list(b.faculty))), []) AS faculties,
       min(b.submitted_at) AS first_submitted_at, max(b.submitted_at) AS last_submitted_at
FROM agreements a LEFT JOIN import_batches b USING (batch_id)
WHERE a.code IS NOT NULL GROUP BY a.code
"""


def top_partners_by_contracts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` partners with the most live contracts (ties by code), ranked 1..k."""
    t = Tables(spark, folder)
    per_batch = live_contracts(t.agreements).groupBy("code", "batch_id").agg(F.count_distinct("contract_id").alias("n"))
    g = per_batch.groupBy("code").agg(F.sum("n").alias("contracts"), F.count("batch_id").alias("batches"))
    top = g.orderBy(F.desc("contracts"), F.asc("code")).limit(k)
    w = Window.orderBy(F.desc("contracts"), F.asc("code"))
    return top.select(F.row_number().over(w).alias("rank"), "code", "contracts", "batches")


TOP_PARTNERS_BY_CONTRACTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY contracts DESC, code) AS INTEGER) AS rank, code, contracts, batches
FROM (SELECT code, count(DISTINCT contract_id) AS contracts, count(DISTINCT batch_id) AS batches
      FROM agreements WHERE code IS NOT NULL AND {LIVE_SQL} GROUP BY code)
ORDER BY contracts DESC, code LIMIT 20
"""


def faculty_partner_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Partners shared by each pair of faculties through live contracts.

    Pairs are formed within one partner's small set of faculties (bounded by the
    number of faculties), never across partners.
    """
    t = Tables(spark, folder)
    pairs = (live_contracts(t.agreements).select("code", "batch_id").distinct()
             .join(t.import_batches.select("batch_id", "faculty"), "batch_id")
             .groupBy("code").agg(F.array_sort(F.collect_set("faculty")).alias("fs")))
    combos = F.flatten(F.transform("fs", lambda a: F.transform(
        F.filter("fs", lambda b: b > a), lambda b: F.struct(a.alias("faculty_a"), b.alias("faculty_b")))))
    return (pairs.select(F.inline(combos)).groupBy("faculty_a", "faculty_b")
            .agg(F.count(F.lit(1)).alias("shared")))


FACULTY_PARTNER_OVERLAP_SQL = f"""
WITH l AS (
  SELECT DISTINCT a.code, b.faculty FROM agreements a JOIN import_batches b USING (batch_id)
  WHERE a.code IS NOT NULL AND {LIVE_SQL})
SELECT x.faculty AS faculty_a, y.faculty AS faculty_b, count(*) AS shared
FROM l x JOIN l y ON x.code = y.code AND x.faculty < y.faculty
GROUP BY 1, 2
"""


def resubmitted_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks submitted more than once, with their submissions and contracts."""
    t = Tables(spark, folder)
    b = t.import_batches
    files = b.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("submissions"), F.array_sort(F.collect_set("faculty")).alias("faculties"),
        F.min("submitted_at").alias("first_submitted_at"), F.max("submitted_at").alias("last_submitted_at"),
    ).filter(F.col("submissions") >= 2)
    resub = b.select("batch_id", "source_file").join(files.select("source_file"), "source_file", "left_semi")
    contracts = (t.agreements.select("batch_id", "contract_id").join(resub, "batch_id")
                 .groupBy("source_file").agg(F.count_distinct("contract_id").alias("contracts")))
    out = files.join(contracts, "source_file", "left")
    return out.select("source_file", "submissions", "faculties", "first_submitted_at", "last_submitted_at",
                      F.coalesce("contracts", F.lit(0)).cast("long").alias("contracts"))


RESUBMITTED_WORKBOOKS_SQL = """
WITH f AS (
  SELECT source_file, count(*) AS submissions, list_sort(list_distinct(list(faculty))) AS faculties,
         min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at
  FROM import_batches GROUP BY source_file HAVING count(*) >= 2)
SELECT f.*, (SELECT count(DISTINCT a.contract_id) FROM agreements a JOIN import_batches b USING (batch_id)
             WHERE b.source_file = f.source_file) AS contracts
FROM f
"""


def contract_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Live contracts and partners per partner country and UTC submission year."""
    t = Tables(spark, folder)
    per_batch = live_contracts(t.agreements).groupBy("batch_id", "country", "code").agg(
        F.count_distinct("contract_id").alias("n"))
    years = t.import_batches.select("batch_id", utc_year("submitted_at").alias("year")).distinct()
    per_partner = per_batch.join(years, "batch_id").groupBy("country", "year", "code").agg(F.sum("n").alias("n"))
    return per_partner.groupBy("country", "year").agg(F.sum("n").alias("contracts"), F.count("code").alias("partners"))


CONTRACT_TREND_BY_COUNTRY_SQL = f"""
SELECT a.country, CAST(year(timezone('UTC', b.submitted_at)) AS INTEGER) AS year,
       count(DISTINCT a.contract_id) AS contracts, count(DISTINCT a.code) AS partners
FROM agreements a JOIN import_batches b USING (batch_id)
WHERE a.code IS NOT NULL AND {LIVE_SQL}
GROUP BY 1, 2
"""


def department_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Live contracts and partners per home faculty and department token as written."""
    t = Tables(spark, folder)
    tokens = live_contracts(t.agreements).select(
        "batch_id", "contract_id", "code", F.explode(contract_tokens("fullname")).alias("token"))
    per_batch = tokens.groupBy("batch_id", "token", "code").agg(F.count_distinct("contract_id").alias("n"))
    per_partner = (per_batch.join(t.import_batches.select("batch_id", "faculty").distinct(), "batch_id")
                   .groupBy("faculty", "token", "code").agg(F.sum("n").alias("n")))
    return per_partner.groupBy("faculty", "token").agg(F.sum("n").alias("contracts"), F.count("code").alias("partners"))


TOKENS_SQL = "list_filter(string_split(replace(fullname, ' ', ''), ',')[2:], lambda x: x <> '')"

DEPARTMENT_ACTIVITY_SQL = f"""
WITH t AS (
  SELECT b.faculty, a.contract_id, a.code, unnest({TOKENS_SQL}) AS token
  FROM agreements a JOIN import_batches b USING (batch_id)
  WHERE a.code IS NOT NULL AND {LIVE_SQL})
SELECT faculty, token, count(DISTINCT contract_id) AS contracts, count(DISTINCT code) AS partners
FROM t GROUP BY 1, 2
"""


def late_rows_by_batch(spark: SparkSession, folder: str, allowed_hours: float = 24.0) -> DataFrame:
    """Per batch: contract rows, rows loaded later than allowed or before submission, largest delay."""
    t = Tables(spark, folder)
    c = distinct_contracts(t.agreements, "batch_id", "loaded_at")
    j = c.join(t.import_batches.select("batch_id", "submitted_at"), "batch_id")
    delay = micros_between("loaded_at", "submitted_at")
    allowed = int(allowed_hours * 3600 * 1_000_000)
    return j.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(delay > allowed).alias("late"),
        F.count_if(delay < 0).alias("early"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


LATE_ROWS_BY_BATCH_SQL = """
WITH c AS (SELECT DISTINCT ON (contract_id) batch_id, loaded_at FROM agreements),
d AS (SELECT c.batch_id, epoch_us(c.loaded_at) - epoch_us(b.submitted_at) AS us
      FROM c JOIN import_batches b USING (batch_id))
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE us > 86400000000) AS late,
       count(*) FILTER (WHERE us < 0) AS early, CAST(floor(max(us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY batch_id
"""


def approx_partners_per_country(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct partner codes per contract country (HyperLogLog++), with exact row counts."""
    t = Tables(spark, folder)
    return (t.agreements.filter(F.col("code").isNotNull()).groupBy("country")
            .agg(F.approx_count_distinct("code", rsd).cast("double").alias("partners_estimate"),
                 F.count(F.lit(1)).alias("rows")))


def approx_contract_count_quantiles(spark: SparkSession, folder: str,
                                    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 1.0),
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of live contracts per partner; the 1.0 quantile is the exact maximum."""
    t = Tables(spark, folder)
    per_code = live_contracts(t.agreements).groupBy("code").agg(F.count_distinct("contract_id").alias("n"))
    qs = [float(q) for q in quantiles]
    stats = per_code.agg(F.percentile_approx("n", qs, accuracy).alias("v"), F.max("n").alias("mx"),
                         F.count(F.lit(1)).alias("partners"))
    rows = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    out = stats.select(F.inline(rows), "mx", "partners")
    return out.select("q", F.when(F.col("q") >= 1.0, F.col("mx")).otherwise(F.col("value")).cast("long")
                      .alias("value"), "partners")


def code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Partner codes that differ from another only by letter case or surrounding blanks."""
    t = Tables(spark, folder)
    per_code = (t.agreements.filter(F.col("code").isNotNull()).groupBy("code")
                .agg(F.count_distinct("contract_id").alias("n")))
    g = per_code.groupBy(normalize_code("code").alias("normal_code")).agg(
        F.array_sort(F.collect_list("code")).alias("variants"), F.sum("n").cast("long").alias("contracts"))
    return g.filter(F.size("variants") >= 2)


CODE_VARIANTS_SQL = """
SELECT upper(trim(code)) AS normal_code, list_sort(list_distinct(list(code))) AS variants,
       count(DISTINCT contract_id) AS contracts
FROM agreements WHERE code IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT code) >= 2
"""


def unknown_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Department tokens on live contracts that the batch faculty's roster does not list."""
    t = Tables(spark, folder)
    tokens = (live_contracts(t.agreements)
              .select("batch_id", "contract_id", F.explode(contract_tokens("fullname")).alias("token"))
              .filter(F.col("token") != C.ALL_DEPARTMENTS)
              .groupBy("batch_id", "token").agg(F.count_distinct("contract_id").alias("n"))
              .join(t.import_batches.select("batch_id", "faculty").distinct(), "batch_id"))
    known = (department_roster(t.org_units)
             .select("faculty", F.explode("roster").alias("abbr"))
             .select("faculty", strip_spaces("abbr").alias("token")).distinct())
    unknown = tokens.join(F.broadcast(known), ["faculty", "token"], "left_anti")
    return unknown.groupBy("faculty", "token").agg(F.sum("n").alias("contracts"))


ROSTER_SQL = """
SELECT faculty, list(abbr ORDER BY position, unit_id) AS roster
FROM org_units WHERE unit_type = 'K' AND regexp_matches(name, '[Kk]atedra') GROUP BY faculty
"""

UNKNOWN_DEPARTMENTS_SQL = f"""
WITH r AS ({ROSTER_SQL}),
k AS (SELECT DISTINCT faculty, replace(unnest(roster), ' ', '') AS token FROM r),
t AS (
  SELECT b.faculty, a.contract_id, unnest({TOKENS_SQL}) AS token
  FROM agreements a JOIN import_batches b USING (batch_id)
  WHERE a.code IS NOT NULL AND {LIVE_SQL})
SELECT faculty, token, count(DISTINCT contract_id) AS contracts
FROM t WHERE token <> 'všechnykatedry'
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.faculty = t.faculty AND k.token = t.token)
GROUP BY 1, 2
"""


def department_roster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered department roster of every faculty that batches are imported under."""
    t = Tables(spark, folder)
    return roster_for(t.import_batches, t.org_units)


DEPARTMENT_ROSTER_SQL = f"""
WITH r AS ({ROSTER_SQL})
SELECT f.faculty, coalesce(r.roster, []) AS roster
FROM (SELECT DISTINCT faculty FROM import_batches) f LEFT JOIN r USING (faculty)
"""


def latest_per_faculty(partners: DataFrame) -> DataFrame:
    """Departments of each (code, faculty) in its latest batch, from one row per (batch, partner)."""
    latest = F.max_by(F.struct("batch_id", "departments"), F.struct("submitted_at", "batch_id"))
    return (partners.groupBy("code", "faculty").agg(latest.alias("_l"))
            .select("code", "faculty", "_l.batch_id", "_l.departments"))


def partner_faculty_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's departments per home faculty, from that faculty's latest batch naming it."""
    return latest_per_faculty(batch_partners(Tables(spark, folder)))


def contract_code_meanings(agreements: DataFrame, institutions: DataFrame, catalog: DataFrame) -> DataFrame:
    """The known partner code that each contract means: (contract_id, batch_id, code, resolved_code, method).

    Codes are known from the registry, and from the catalog where no registry code differs only by
    letter case or outer blanks. A text means the known code that equals it or else the only one that
    differs in that way. The contract's code counts first, then the start of its internal name.
    """
    def source(df: DataFrame, registered: bool) -> DataFrame:
        return df.filter(F.col("code").isNotNull()).select(normalize_code("code").alias("_normal"), "code",
                                                           F.lit(registered).alias("_registered"))

    variants = source(institutions, True).unionByName(source(catalog, False)).groupBy("_normal").agg(
        F.collect_set(F.when(F.col("_registered"), F.col("code"))).alias("_r"),
        F.collect_set(F.when(~F.col("_registered"), F.col("code"))).alias("_c"))
    known = variants.select("_normal", F.when(F.size("_r") > 0, F.col("_r")).otherwise(F.col("_c")).alias("_codes"))

    def with_meaning(df: DataFrame, text: str, name: str) -> DataFrame:
        means = F.when(F.array_contains("_codes", F.col(text)), F.col(text)).when(F.size("_codes") == 1, F.col("_codes")[0])
        return (df.withColumn("_key", normalize_code(text)).join(known, F.col("_key") == F.col("_normal"), "left")
                .withColumn(name, means).drop("_key", "_normal", "_codes"))

    contracts = distinct_contracts(agreements, "batch_id", "code", "fullname").withColumn(
        "_start", F.substring_index("fullname", ",", 1))
    found = with_meaning(with_meaning(contracts, "code", "_by_code"), "_start", "_by_name")
    method = (F.when(F.col("_by_code") == F.col("code"), "exact").when(F.col("_by_code").isNotNull(), "variant")
              .when(F.col("_by_name").isNotNull(), "fullname"))
    return found.select("contract_id", "batch_id", "code", F.coalesce("_by_code", "_by_name").alias("resolved_code"),
                        method.alias("method"))


def resolve_contract_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract the partner code it means, so that mistyped and missing codes lose no contract."""
    t = Tables(spark, folder)
    return contract_code_meanings(t.agreements, t.institutions, read_catalog(spark, t.catalog_path))


def stale_partners(spark: SparkSession, folder: str,
                   cutoff: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Catalog partners that no live contract has named since ``cutoff``."""
    t = Tables(spark, folder)
    catalog = read_catalog(spark, t.catalog_path).filter(F.col("code").isNotNull())
    rows = catalog.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
    last = (t.agreements.filter(is_live("fullname") & F.col("code").isNotNull())
            .select("code", "batch_id").distinct()
            .join(t.import_batches.select("batch_id", "submitted_at"), "batch_id")
            .groupBy("code").agg(F.max("submitted_at").alias("last_submitted_at")))
    cut_ts = F.lit(cutoff)
    j = rows.join(last, "code", "left")
    return (j.filter(F.col("last_submitted_at").isNull() | (F.col("last_submitted_at") < cut_ts))
            .select("code", "last_submitted_at", "rows"))


CATALOG_SQL = READ_CATALOG_SQL

STALE_PARTNERS_SQL = f"""
WITH c AS ({CATALOG_SQL}),
r AS (SELECT code, count(*) AS rows FROM c WHERE code IS NOT NULL GROUP BY code),
l AS (SELECT a.code, max(b.submitted_at) AS last_submitted_at
      FROM agreements a JOIN import_batches b USING (batch_id) WHERE {LIVE_SQL} GROUP BY a.code)
SELECT r.code, l.last_submitted_at, r.rows
FROM r LEFT JOIN l USING (code)
WHERE l.last_submitted_at IS NULL OR l.last_submitted_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""

_MEANS = """SELECT t.text, coalesce(max(k.code) FILTER (WHERE k.code = t.text),
                                    CASE WHEN count(k.code) = 1 THEN max(k.code) END) AS code
            FROM t JOIN k ON upper(trim(k.code, ' ')) = upper(trim(t.text, ' ')) GROUP BY t.text"""

RESOLVE_CONTRACT_CODES_SQL = f"""
WITH i AS (SELECT DISTINCT code FROM institutions WHERE code IS NOT NULL),
k AS (FROM i UNION SELECT code FROM partner_catalog
      WHERE code IS NOT NULL AND upper(trim(code, ' ')) NOT IN (SELECT upper(trim(code, ' ')) FROM i)),
a AS (SELECT DISTINCT ON (contract_id) contract_id, batch_id, code, string_split(fullname, ',')[1] AS start FROM agreements),
t AS (SELECT code AS text FROM a WHERE code IS NOT NULL UNION SELECT start FROM a WHERE start IS NOT NULL),
m AS ({_MEANS})
SELECT a.contract_id, a.batch_id, a.code, coalesce(c.code, n.code) AS resolved_code,
       CASE WHEN c.code = a.code THEN 'exact' WHEN c.code IS NOT NULL THEN 'variant' WHEN n.code IS NOT NULL THEN 'fullname' END AS method
FROM a LEFT JOIN m c ON c.text = a.code LEFT JOIN m n ON n.text = a.start
"""
