"""Import jobs: consolidate a batch, label its fields, enrich, and upsert into the catalog.

The catalog has one row per (partner, study field). Importing a batch replaces every
stored row of each partner the batch names: faculty and departments come from the
batch, field codes are the union of the stored codes and the batch's, and name,
website and point come from the registry and the gazetteer.

Applying many batches in submission order has a closed form, which the ordered job
uses to apply any number of batches in one distributed step: each partner takes
faculty, departments, city and country from its last batch, and its field codes are
its stored codes united with the codes chosen in every batch that named it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerkit.functions.text import empty_list
from partnerkit.operators.contracts import consolidate, expand_wildcard, live_contracts, roster_for
from partnerkit.operators.enrich import enrich_partners, registry_by_code, with_url
from partnerkit.operators.fields import (clean_field_labels, label_rows, merge_field_codes, new_field_codes,
                                         single_contract_field_pieces, stored_field_codes)
from partnerkit.operators.maintain import upsert_by_key
from partnerkit.schemas import CATALOG_COLUMNS, PLACES
from partnerkit.session import list_subdirs, new_work_dir, path_exists
from partnerkit.sources.buckets import stored_buckets
from partnerkit.sources.catalog import (READ_CATALOG_SQL, empty_catalog, read_catalog, read_snapshot,
                                        write_snapshot)
from partnerkit.sources.tables import Tables

# --------------------------------------------------------------------------- batch steps

def batch_partners(tables: Tables, batch_filter: Column | None = None,
                   batch_ids: DataFrame | None = None, agreements: DataFrame | None = None,
                   all_contracts: bool = False, per_token: bool = False,
                   import_batches: DataFrame | None = None) -> DataFrame:
    """Consolidated live contracts per (batch, partner), wildcard expanded by the batch's faculty.

    ``batch_filter`` (a predicate on ``batch_id``) is pushed into the Parquet scan;
    ``batch_ids`` restricts to a set of batches with a semi join. ``agreements``
    replaces the folder's contract table (for example, rows received by a stream) and
    ``import_batches`` its submission table (for example, one workbook submitted now).
    ``all_contracts`` unites the field codes of every live contract of a partner;
    ``per_token`` expands every wildcard token and keeps repeated departments once.
    """
    agreements = tables.agreements if agreements is None else agreements
    batches = tables.import_batches if import_batches is None else import_batches
    if batch_filter is not None:
        agreements, batches = agreements.filter(batch_filter), batches.filter(batch_filter)
    if batch_ids is not None:
        agreements = agreements.join(batch_ids, "batch_id", "left_semi")
        batches = batches.join(batch_ids, "batch_id", "left_semi")
    cons = consolidate(live_contracts(agreements), all_contracts=all_contracts)
    cons = cons.join(batches.select("batch_id", "faculty", "submitted_at"), "batch_id")
    return expand_wildcard(cons, roster_for(batches, tables.org_units), per_token=per_token)


def largest_batch(tables: Tables) -> int:
    """The submitted batch with the most contract rows (lowest id on ties): the default to preview."""
    row = (tables.agreements.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("batch_id")).limit(1).first())
    if row is None:
        raise ValueError("no contract rows were submitted")
    return int(row["batch_id"])


def single_batch(tables: Tables, batch_id: int | None, all_contracts: bool = False,
                 per_token: bool = False) -> DataFrame:
    """Partners of one batch: ``code, contract_id, city, country, field_codes, departments, faculty``.

    ``batch_id`` None means the largest batch.
    """
    if batch_id is None:
        batch_id = largest_batch(tables)
    return batch_partners(tables, F.col("batch_id") == F.lit(batch_id), all_contracts=all_contracts,
                          per_token=per_token)


def fold_batches(partners: DataFrame) -> DataFrame:
    """Collapse (batch, partner) rows into the net effect of applying them in order.

    Faculty, departments, the chosen contract and its city and country come from the
    partner's latest batch by (submitted_at, batch_id); ``new_codes`` unites the
    field codes chosen in every batch. One aggregate per partner code.
    """
    last = F.max_by(F.struct("faculty", "departments", "contract_id", "city", "country", "batch_id"),
                    F.struct("submitted_at", "batch_id"))
    codes = F.array_distinct(F.flatten(F.transform("_texts", new_field_codes)))
    return (partners.groupBy("code").agg(last.alias("_l"), F.collect_set("field_codes").alias("_texts"))
            .select("code", "_l.faculty", "_l.departments", "_l.contract_id", "_l.city", "_l.country",
                    codes.alias("new_codes")))


def single_batch_effect(partners: DataFrame) -> DataFrame:
    """The net effect of one batch: its partner rows are already one per code."""
    return partners.select("code", "faculty", "departments", "contract_id", "city", "country",
                           new_field_codes("field_codes").alias("new_codes"))


def partner_rows(folded: DataFrame, stored: DataFrame, tables: Tables,
                 enrichment: DataFrame | None = None) -> DataFrame:
    """Catalog rows of the folded partners: merged fields, labels, name, url and point."""
    stored = stored.join(folded.select("code"), "code", "left_semi")
    merged = merge_field_codes(folded, stored_field_codes(stored), "new_codes")
    if enrichment is None:
        enrichment = enrich_partners(folded, tables.institutions, tables.places)
    enriched = merged.join(enrichment, "code", "left")
    return label_rows(enriched, tables.field_labels).select(*CATALOG_COLUMNS)


@dataclass
class ImportResult:
    """Outcome of one import: the new catalog and what the import reports."""

    catalog: DataFrame
    path: str
    skipped_without_code: int
    rows_without_point: int
    metrics: dict = field(default_factory=dict)


def run_import_batch(spark: SparkSession, folder: str | None, batch_id: int | None = None,
                     catalog_path: str | None = None, output: str | None = None, all_contracts: bool = False,
                     per_token: bool = False, agreements: DataFrame | None = None,
                     import_batches: DataFrame | None = None, tables: Tables | None = None) -> ImportResult:
    """Import batch ``batch_id`` into the catalog stored at ``catalog_path``.

    Without a ``batch_id`` it is the largest batch or, where ``import_batches`` is given, all of
    those, in their order.

    The stored catalog (an empty one when none is stored) loses every row of the
    batch's partners, which are replaced by the batch's rows. The new catalog goes
    to ``output`` (a new location; never the one being read). A catalog in buckets gets a new version
    instead, where no ``output`` is given, and only the buckets of the batch's partners are written. Reports the number of
    contracts skipped for lack of a partner code and of imported rows without a point;
    the latter is observed while the catalog is written, without another pass.
    ``all_contracts``, ``per_token``, ``agreements`` and ``import_batches`` are as in
    :func:`batch_partners`; ``tables`` replaces the folder's tables.
    """
    tables = tables or Tables(spark, folder)
    if batch_id is None and import_batches is None:
        batch_id = largest_batch(tables)
    chosen = None if batch_id is None else F.col("batch_id") == F.lit(batch_id)
    contracts = tables.agreements if agreements is None else agreements
    catalog_path = catalog_path or tables.catalog_path
    stored = read_catalog(spark, catalog_path)
    partners = batch_partners(tables, chosen, agreements=contracts,
                              all_contracts=all_contracts, per_token=per_token,
                              import_batches=import_batches).persist(StorageLevel.MEMORY_AND_DISK)
    effect = fold_batches(partners) if chosen is None else single_batch_effect(partners)
    enrichment = enrich_partners(effect, tables.institutions, tables.places).persist(StorageLevel.MEMORY_AND_DISK)
    rows = partner_rows(effect, stored, tables, enrichment)
    obs = Observation("import")
    rows = rows.observe(obs, F.count_if(F.col("longitude").isNull() | F.col("latitude").isNull()).alias("no_point"),
                        F.count(F.lit(1)).alias("rows"))
    buckets = None if output or catalog_path is None else stored_buckets(spark, catalog_path)
    if buckets:
        table, version = buckets
        output = f"{table.path}/manifest/{table.replace(partners, rows, version)}"
    else:
        output = output or new_work_dir(spark, "catalog")
        write_snapshot(upsert_by_key(stored, rows, keys=partners), output)
    metrics = obs.get
    partners.unpersist()
    enrichment.unpersist()
    skipped = (contracts.filter(F.col("code").isNull() if chosen is None else chosen & F.col("code").isNull())
               .select(F.count_distinct("contract_id")).first()[0])
    return ImportResult(read_catalog(spark, output), output, int(skipped), int(metrics.get("no_point", 0)),
                        dict(metrics))


def run_import_workbooks(spark: SparkSession, folder: str | None, workbooks: str, faculty: str,
                         batch_id: int | None = None, catalog_path: str | None = None,
                         output: str | None = None, tables: Tables | None = None) -> ImportResult:
    """Import the contract workbooks (XLSX) under ``workbooks``, each as a batch of ``faculty``.

    The registry, gazetteer, classification and units come from ``folder`` (or ``tables``) as for
    any import; the workbook rows become the batches' contracts (submitted now, in path order).
    """
    from partnerkit.sources.workbooks import read_contract_workbooks

    first_id = batch_id if batch_id is not None else int(uuid.uuid4().int % 1_000_000_000)
    contracts = read_contract_workbooks(spark, workbooks, first_id).persist(StorageLevel.MEMORY_AND_DISK)
    batches = contracts.select("batch_id", "source_file").distinct().withColumns(
        {"faculty": F.lit(faculty), "submitted_at": F.lit(datetime.now(timezone.utc))})
    result = run_import_batch(spark, folder, None, catalog_path, output, agreements=contracts, import_batches=batches,
                              tables=tables)
    contracts.unpersist()
    return result


def run_import_files(spark: SparkSession, workbooks: str, faculty: str, registry: str, labels: str, departments: str,
                     places: str | None = None, catalog: str | None = None, output: str | None = None) -> ImportResult:
    """Import contract workbooks with every other input from a file too.

    ``registry``, ``labels`` and ``catalog`` are workbooks (the catalog may also be one that a job wrote, or
    missing); ``departments`` is the faculty's unit list and ``places`` the gazetteer, both ``;``-separated
    text. Without a gazetteer no partner gets a point.
    """
    from partnerkit.sources import workbooks as files

    tables = Tables(spark, None, {
        "institutions": files.read_registry_workbooks(spark, registry),
        "field_labels": files.read_field_label_workbooks(spark, labels),
        "org_units": files.read_department_list(spark, departments, faculty),
        "places": files.read_place_list(spark, places) if places else spark.createDataFrame([], PLACES)})
    return run_import_workbooks(spark, None, workbooks, faculty, catalog_path=catalog, output=output, tables=tables)


# --------------------------------------------------------------------------- per-step queries

def consolidate_departments(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """One row per partner with a live contract in the batch, departments merged.

    Tokens of every live contract in row order, the all-departments wildcard replaced
    by the faculty's roster when it stands alone, and the values of the partner's
    lowest-numbered live contract.
    """
    return single_batch(Tables(spark, folder), batch_id).select(
        "code", "contract_id", "city", "country", "field_codes", "departments")


def merge_and_label_fields(spark: SparkSession, folder: str, batch_id: int | None = None,
                           catalog_path: str | None = None) -> DataFrame:
    """One labelled row per distinct field code of each batch partner, stored codes included."""
    tables = Tables(spark, folder)
    stored = read_catalog(spark, catalog_path or tables.catalog_path)
    partners = single_batch(tables, batch_id).select(
        "code", "contract_id", new_field_codes("field_codes").alias("new_codes"))
    merged = merge_field_codes(partners, stored_field_codes(stored), "new_codes")
    return label_rows(merged, tables.field_labels).select("code", "contract_id", "field_codes", "field_name")


def label_fields(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Older labelling without stored history: one row per partner and distinct field code.

    Pieces come from the chosen contract's text split at each exact ", "; an empty
    piece counts as a code and null or empty text gives one null code.
    """
    tables = Tables(spark, folder)
    lab = clean_field_labels(tables.field_labels).select(F.col("field_code").alias("_piece"),
                                                          F.col("label").alias("field_name"))
    p = single_batch(tables, batch_id).select(
        "code", "contract_id", F.array_distinct(single_contract_field_pieces("field_codes")).alias("_pieces"))
    p = p.withColumn("field_codes", F.array_sort(F.array_compact("_pieces")))
    rows = p.select("code", "contract_id", "field_codes", F.explode("_pieces").alias("_piece"))
    return rows.join(F.broadcast(lab), "_piece", "left").select("code", "contract_id", "field_codes", "field_name")


def enrich_url(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Official name and website with a scheme for each partner of the batch."""
    tables = Tables(spark, folder)
    codes = single_batch(tables, batch_id).select("code")
    reg = with_url(registry_by_code(tables.institutions.join(codes, "code", "left_semi")))
    return codes.join(reg, "code", "left").select("code", F.col("legal_name").alias("university"), "url")


def enrich_coordinates(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Gazetteer point of each partner of the batch: by official name, else by address."""
    tables = Tables(spark, folder)
    codes = single_batch(tables, batch_id).select("code")
    return enrich_partners(codes, tables.institutions, tables.places).select(
        "code", "place_id", "longitude", "latitude", "match_method")


def import_batch(spark: SparkSession, folder: str, batch_id: int | None = None,
                 catalog_path: str | None = None) -> DataFrame:
    """The whole new catalog after importing one batch (written to a new location)."""
    return run_import_batch(spark, folder, batch_id, catalog_path).catalog


def import_preview(spark: SparkSession, folder: str, catalog_path: str | None = None) -> DataFrame:
    """For every submitted batch, judged alone against the stored catalog, what it would change.

    All batches are consolidated in one aggregate; the stored catalog, the registry
    and the gazetteer are each joined once at partner grain.
    """
    tables = Tables(spark, folder)
    stored = read_catalog(spark, catalog_path or tables.catalog_path)
    p = live_contracts(tables.agreements).select("batch_id", "code").distinct()
    codes = p.select("code").distinct()
    stored_rows = stored.filter(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("_rows"))
    registered = tables.institutions.select("code").filter(F.col("code").isNotNull()).distinct() \
        .withColumn("_reg", F.lit(True))
    points = enrich_partners(codes, tables.institutions, tables.places).select(
        "code", (F.col("longitude").isNull() | F.col("latitude").isNull()).alias("_unlocated"))
    j = (p.join(stored_rows, "code", "left").join(registered, "code", "left").join(points, "code", "left"))
    per_batch = j.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("partners"),
        F.count_if(F.col("_rows").isNull()).alias("new_partners"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("replaced_rows"),
        F.count_if(F.col("_reg").isNull()).alias("unregistered"),
        F.count_if(F.col("_unlocated")).alias("unlocated"))
    out = tables.import_batches.select("batch_id", "faculty").join(per_batch, "batch_id", "left")
    return out.select("batch_id", "faculty", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                               ("partners", "new_partners", "replaced_rows", "unregistered",
                                                "unlocated")])


# --------------------------------------------------------------------------- ordered application

LEDGER_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("partners", T.StringType()),  # folder of the step's consolidated partner rows
])
# Batches consolidated and recorded together; a stop loses the work on one such step. Every step reads the
# contract table, so where many batches are pending the steps grow instead of their number.
BATCHES_PER_STEP = 100
MOST_STEPS = 8


def rows_without_point_per_batch(partners: DataFrame, stored: DataFrame, points: DataFrame) -> DataFrame:
    """Rows each batch's import writes without a point, as if the batches ran one by one.

    A partner's import writes max(1, n) rows, n being the distinct codes in its stored
    codes united with the codes of every batch so far. n is a running count of codes
    by the batch that first brought them, so no batch is replayed. Only partners
    without a point are looked at.
    """
    d = partners.join(points.filter("_unlocated").select("code"), "code", "left_semi").select("batch_id", "code", F.struct("submitted_at", "batch_id").alias("_ord"),
                        new_field_codes("field_codes").alias("_codes"))
    old = stored_field_codes(stored).join(d.select("code").distinct(), "code", "left_semi")
    old_n = old.select("code", F.size("stored_codes").alias("_old_n"))
    old_elems = old.select("code", F.explode("stored_codes").alias("_fc"))
    firsts = (d.select("code", "_ord", F.explode("_codes").alias("_fc"))
              .join(old_elems, ["code", "_fc"], "left_anti")
              .groupBy("code", "_fc").agg(F.min("_ord").alias("_ord"))
              .groupBy("code", "_ord").agg(F.count(F.lit(1)).alias("_new")))
    w = Window.partitionBy("code").orderBy("_ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frame = (d.select("batch_id", "code", "_ord").join(firsts, ["code", "_ord"], "left")
             .join(old_n, "code", "left")
             .withColumn("_n", F.coalesce("_old_n", F.lit(0)) + F.sum(F.coalesce("_new", F.lit(0))).over(w)))
    return frame.groupBy("batch_id").agg(F.sum(F.greatest(F.lit(1), "_n")).cast("long").alias("rows_without_point"))


@dataclass
class OrderedImportResult:
    catalog: DataFrame
    version: str | None
    store: str
    steps_run: int
    finished: bool


def _complete(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[str]:
    """Sub-folders whose write has finished, in the order of their names; a write that was cut off is ignored."""
    return [f"{folder}/{s}" for s in list_subdirs(spark, folder) if path_exists(spark, f"{folder}/{s}/{marker}")]


def _ledger(spark: SparkSession, store: str) -> DataFrame | None:
    steps = _complete(spark, f"{store}/ledger")
    return spark.read.schema(LEDGER_SCHEMA).parquet(*steps) if steps else None


def undone_batches(spark: SparkSession, store: str) -> DataFrame:
    """Ids of the batches that were taken back out of the import at ``store``."""
    undone = _complete(spark, f"{store}/undone")
    return spark.read.schema("batch_id long").parquet(*undone).distinct() if undone else spark.range(0).toDF("batch_id")


def recorded_partners(spark: SparkSession, store: str, with_undone: bool = False) -> DataFrame | None:
    """The consolidated row of every recorded (batch, partner); None before the first step.

    Those of undone batches are left out, unless ``with_undone``.
    """
    ledger = _ledger(spark, store)
    if ledger is None:
        return None
    rows = spark.read.parquet(*[r[0] for r in ledger.select("partners").distinct().collect()])
    return rows if with_undone else rows.join(undone_batches(spark, store), "batch_id", "left_anti")


def run_batches_in_order(spark: SparkSession, folder: str, store: str, start: str = "stored",
                         catalog_path: str | None = None, batches_per_step: int | None = None,
                         max_steps: int | None = None) -> OrderedImportResult:
    """Apply every submitted batch in order of (submitted_at, batch_id), resumably.

    ``start`` is ``stored`` (begin from the stored catalog) or ``empty``. Each step
    consolidates the next ``batches_per_step`` batches that the ledger lacks (by default 100, or
    an eighth of those pending if that is more) into one row per (batch, partner), writes them to a new folder and then records the batches. The
    catalog follows from the starting catalog and all recorded rows, through their closed
    form. So a stop costs one step at most, wherever it happens, and a batch that is
    registered late takes the place that its submission time gives it. ``max_steps``
    stops early; the catalog then has the batches recorded so far.
    """
    tables = Tables(spark, folder)
    ledger = _ledger(spark, store)
    first = 1 if ledger is None else ledger.agg(F.max("step")).first()[0] + 1
    pending = tables.import_batches.join(undone_batches(spark, store), "batch_id", "left_anti")
    if ledger is not None:
        pending = pending.join(ledger.select("batch_id"), "batch_id", "left_anti")
    pending = pending.select("batch_id", "submitted_at").orderBy("submitted_at", "batch_id").toArrow()
    per_step = batches_per_step or max(BATCHES_PER_STEP, -(-len(pending) // MOST_STEPS))
    starts = range(0, len(pending), per_step)[:max_steps]
    for step, begin in enumerate(starts, first):
        chunk = spark.createDataFrame(pending.slice(begin, per_step))
        name = f"{step:06d}-{uuid.uuid4().hex[:12]}"
        partners = f"{store}/partners/{name}"
        batch_partners(tables, batch_ids=F.broadcast(chunk.select("batch_id"))).write.parquet(partners)
        (chunk.select(F.lit(step).alias("step"), "batch_id", "submitted_at", F.lit(partners).alias("partners"))
         .coalesce(1).write.parquet(f"{store}/ledger/{name}"))
    steps_run, finished = len(starts), len(starts) * per_step >= len(pending)
    version = _catalog_version(spark, tables, store, start, catalog_path)
    if version is None:
        stored = empty_catalog(spark) if start == "empty" else read_catalog(spark, catalog_path or tables.catalog_path)
        return OrderedImportResult(stored, None, store, steps_run, finished)
    return OrderedImportResult(read_snapshot(spark, f"{version}/catalog"), f"{version}/catalog", store, steps_run, finished)


def _catalog_version(spark: SparkSession, tables: Tables, store: str, start: str, catalog_path: str | None) -> str | None:
    """The folder of the catalog that has all recorded batches, written now unless it is there already.

    Where batches were only undone since an earlier version, the partners that they do not name keep their rows
    of that version, and so do their counts in the report.
    """
    ledger = _ledger(spark, store)
    if ledger is None:
        return None
    undone = undone_batches(spark, store)
    state = f"{ledger.count():012d}-{undone.count():09d}-"
    versions = [v for v in _complete(spark, f"{store}/versions", "report/_SUCCESS")
                if v.rsplit("/", 1)[-1].startswith(state.split("-")[0])]
    if versions and versions[-1].rsplit("/", 1)[-1].startswith(state):
        return versions[-1]
    base = empty_catalog(spark) if start == "empty" else read_catalog(spark, catalog_path or tables.catalog_path)
    partners, held = recorded_partners(spark, store), []
    if versions:
        earlier, report_before = read_snapshot(spark, f"{versions[-1]}/catalog"), spark.read.parquet(f"{versions[-1]}/report")
        gone = report_before.join(undone, "batch_id", "left_semi").select("batch_id")
        taken = recorded_partners(spark, store, with_undone=True).join(F.broadcast(gone), "batch_id", "left_semi").persist(
            StorageLevel.MEMORY_AND_DISK)
        named = taken.select("code").distinct()
        base = base.join(named, "code", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        partners = partners.join(named, "code", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        held = [taken, base, partners]
    ledger = ledger.join(undone, "batch_id", "left_anti")
    folded = fold_batches(partners).persist(StorageLevel.MEMORY_AND_DISK)
    enrichment = enrich_partners(folded, tables.institutions, tables.places).persist(StorageLevel.MEMORY_AND_DISK)
    version = f"{store}/versions/{state}{uuid.uuid4().hex[:12]}"
    rows = upsert_by_key(base, partner_rows(folded, base, tables, enrichment), keys=folded)
    write_snapshot(earlier.join(named, "code", "left_anti").select(*CATALOG_COLUMNS).unionByName(rows) if versions else rows,
                   f"{version}/catalog")
    no_point = F.col("longitude").isNull() | F.col("latitude").isNull()
    report = rows_without_point_per_batch(partners, base, enrichment.select("code", no_point.alias("_unlocated")))
    if versions:
        points = earlier.join(named, "code", "left_semi").groupBy("code").agg(F.bool_or(no_point).alias("_unlocated"))
        before = rows_without_point_per_batch(partners.unionByName(taken), base, points)
        report = (report_before.select("batch_id", "rows_without_point").unionByName(report)
                  .unionByName(before.select("batch_id", (-F.col("rows_without_point")).alias("rows_without_point")))
                  .groupBy("batch_id").agg(F.sum("rows_without_point").alias("rows_without_point")))
    (ledger.select("step", "batch_id", "submitted_at").join(report, "batch_id", "left")
     .withColumn("rows_without_point", F.coalesce("rows_without_point", F.lit(0)).cast("long"))
     .write.parquet(f"{version}/report"))
    for kept in (folded, enrichment, *held):
        kept.unpersist()
    return version


def batch_report(spark: SparkSession, store: str) -> DataFrame:
    """Per applied batch: the step that recorded it and its rows without a point."""
    versions = _complete(spark, f"{store}/versions", "report/_SUCCESS")
    if not versions:
        return spark.createDataFrame([], "batch_id long, step int, submitted_at timestamp, rows_without_point long")
    return spark.read.parquet(f"{versions[-1]}/report")


def import_batches_in_order(spark: SparkSession, folder: str, store: str | None = None,
                            batches_per_step: int | None = None) -> DataFrame:
    """The final catalog after applying every submitted batch, in order, to the stored catalog."""
    store = store or new_work_dir(spark, "ordered-import")
    return run_batches_in_order(spark, folder, store, "stored", batches_per_step=batches_per_step).catalog


def rebuild_catalog(spark: SparkSession, folder: str, store: str | None = None,
                    batches_per_step: int | None = None) -> DataFrame:
    """The catalog rebuilt from an empty one by applying every submitted batch in order."""
    store = store or new_work_dir(spark, "rebuild")
    return run_batches_in_order(spark, folder, store, "empty", batches_per_step=batches_per_step).catalog


def run_undo(spark: SparkSession, folder: str, store: str, batch_ids: list[int], start: str = "stored",
             catalog_path: str | None = None) -> OrderedImportResult:
    """Take wrongly imported batches back out of the import at ``store``, as if they had never been submitted.

    The batches are recorded as undone, so a resumed import leaves them out too, and a new catalog is written from
    the recorded rows of all others. The order of several undos does not matter, and a repeated one changes nothing.
    """
    new = spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id long").join(
        undone_batches(spark, store), "batch_id", "left_anti")
    new.distinct().coalesce(1).write.parquet(f"{store}/undone/{uuid.uuid4().hex}")
    return run_batches_in_order(spark, folder, store, start, catalog_path)


def undo_import(spark: SparkSession, folder: str, batch_id: int | None = None, store: str | None = None) -> DataFrame:
    """The catalog after importing every batch and undoing one (the largest by default)."""
    store = store or new_work_dir(spark, "undo")
    run_batches_in_order(spark, folder, store)
    return run_undo(spark, folder, store, [largest_batch(Tables(spark, folder)) if batch_id is None else batch_id]).catalog


def tables_from_files(spark: SparkSession, target: str, *, workbooks: str, submissions: DataFrame, registry: str, labels: str,
                      departments: str, places: DataFrame, catalog: str | None = None) -> str:
    """Read everything an import needs from the files that faculties and services hand in, into a new tables folder.

    ``workbooks`` has one folder per submission, named by its batch id, with its contract workbook; ``registry``,
    ``labels`` and ``catalog`` are workbooks and ``departments`` the unit lists of all faculties. Every
    file is parsed once. A file without one of its headers raises an error that names both.
    """
    from partnerkit.sources import workbooks as files

    tables = {"agreements": files.read_submitted_workbooks(spark, workbooks), "import_batches": submissions,
              "institutions": files.read_registry_workbooks(spark, registry), "places": places,
              "field_labels": files.read_field_label_workbooks(spark, labels),
              "org_units": files.read_department_lists(spark, departments), "partner_catalog": read_catalog(spark, catalog)}
    for name, table in tables.items():
        table.write.parquet(f"{target}/{name}.parquet")
    return target


def import_submissions(spark: SparkSession, store: str | None = None, **files) -> OrderedImportResult:
    """Import every submitted workbook, in order of submission, with the other inputs read from files too.

    ``files`` are those of :func:`tables_from_files`. Without a catalog workbook the import starts from an
    empty catalog. The new catalog is written under ``store``; a later call with the same store
    takes up the submissions that it lacks.
    """
    folder = tables_from_files(spark, new_work_dir(spark, "files"), **files)
    return run_batches_in_order(spark, folder, store or new_work_dir(spark, "submissions"))


# --------------------------------------------------------------------------- reference SQL

_LIVE = "fullname IS NOT NULL AND fullname <> 'STORNO'"
_TOKENS = "list_filter(string_split(replace(fullname, ' ', ''), ',')[2:], lambda x: x <> '')"
_SPLIT = "coalesce(list_filter(string_split({0}, ', '), lambda x: x <> ''), [])"
_ROSTER = """SELECT faculty, list(abbr ORDER BY position, unit_id) AS roster FROM org_units
             WHERE unit_type = 'K' AND regexp_matches(name, '[Kk]atedra') GROUP BY faculty"""
_LABELS = r"""SELECT field_code, regexp_replace(regexp_replace(label, '(?i)– obory [dj]\. n\.', '', 'g'),
                                                  '[\t\n\x0B\f\r\x{85}\p{Z}]+$', '') AS label FROM field_labels"""
_REGISTRY = """SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY legal_name NULLS FIRST, website_url NULLS FIRST,
                                 street NULLS FIRST, city NULLS FIRST, country_cd NULLS FIRST) AS rn
    FROM institutions WHERE code IS NOT NULL) WHERE rn = 1"""
_CATALOG = READ_CATALOG_SQL

# Per (batch, partner) consolidation of every batch, wildcard expanded.
_ALL_BATCHES = f"""
r AS ({_ROSTER}),
lc AS (SELECT DISTINCT ON (contract_id) * FROM agreements WHERE code IS NOT NULL AND {_LIVE}),
g AS (SELECT batch_id, code, min(contract_id) AS contract_id,
             flatten(list({_TOKENS} ORDER BY row_no, contract_id)) AS deps FROM lc GROUP BY batch_id, code),
allb AS (SELECT g.batch_id, g.code, g.contract_id, lc.city, lc.country, lc.field_codes, b.faculty, b.submitted_at,
                CASE WHEN g.deps = ['všechnykatedry'] THEN coalesce(r.roster, []) ELSE g.deps END AS departments
         FROM g JOIN lc ON lc.contract_id = g.contract_id JOIN import_batches b ON b.batch_id = g.batch_id
         LEFT JOIN r ON r.faculty = b.faculty)"""

_LARGEST = "SELECT batch_id FROM agreements GROUP BY batch_id ORDER BY count(*) DESC, batch_id LIMIT 1"
_CONS = f"""{_ALL_BATCHES},
cons AS (SELECT * FROM allb WHERE batch_id = ({_LARGEST}))"""

CONSOLIDATE_DEPARTMENTS_SQL = f"""WITH {_CONS}
SELECT code, contract_id, city, country, field_codes, departments FROM cons"""

_BEST = """
bn AS (SELECT lower(trim(name)) AS k, arg_min(place_id, (priority, place_id)) AS place_id
       FROM places WHERE name IS NOT NULL GROUP BY 1),
ba AS (SELECT lower(trim(street)) AS s, lower(trim(city)) AS c, lower(trim(country_code)) AS cc,
              arg_min(place_id, (priority, place_id)) AS place_id
       FROM places WHERE street IS NOT NULL AND city IS NOT NULL AND country_code IS NOT NULL GROUP BY 1, 2, 3)"""


def _enriched(partners: str) -> str:
    """CTEs ``reg``, ``bn``, ``ba`` and ``enr`` (code, university, url, place_id, point, method)."""
    return f"""reg AS ({_REGISTRY}), {_BEST},
enr AS (SELECT q.code, reg.legal_name AS university,
               CASE WHEN starts_with(reg.website_url, 'http') THEN reg.website_url
                    ELSE 'https://' || reg.website_url END AS url,
               coalesce(bn.place_id, ba.place_id) AS place_id, p.longitude, p.latitude,
               CASE WHEN bn.place_id IS NOT NULL THEN 'name' WHEN ba.place_id IS NOT NULL THEN 'address' END
                 AS match_method
        FROM (SELECT DISTINCT code FROM {partners}) q LEFT JOIN reg ON reg.code = q.code
        LEFT JOIN bn ON bn.k = lower(trim(reg.legal_name))
        LEFT JOIN ba ON ba.s = lower(trim(reg.street)) AND ba.c = lower(trim(reg.city))
                    AND ba.cc = lower(trim(reg.country_cd))
        LEFT JOIN places p ON p.place_id = coalesce(bn.place_id, ba.place_id))"""


ENRICH_URL_SQL = f"""WITH {_CONS}, {_enriched('cons')}
SELECT code, university, url FROM enr"""

ENRICH_COORDINATES_SQL = f"""WITH {_CONS}, {_enriched('cons')}
SELECT code, place_id, longitude, latitude, match_method FROM enr"""


def _merged(partners: str, new_codes: str, stored: str) -> str:
    """CTEs ``st`` (stored codes per partner), ``m`` (merged codes) and ``lab`` (labels)."""
    return f"""st AS (SELECT code, max(field_codes) AS sc FROM ({stored}) WHERE code IS NOT NULL GROUP BY code),
m AS (SELECT x.*, list_sort(list_distinct(list_concat({new_codes}, coalesce(st.sc, []))))
             AS merged_codes FROM {partners} x LEFT JOIN st USING (code)),
lab AS ({_LABELS})"""


MERGE_AND_LABEL_FIELDS_SQL = f"""WITH {_CONS}, {_merged('cons', _SPLIT.format('x.field_codes'), _CATALOG)},
e AS (SELECT m.*, unnest(CASE WHEN len(merged_codes) = 0 THEN [NULL::VARCHAR] ELSE merged_codes END) AS fc FROM m)
SELECT e.code, e.contract_id, e.merged_codes AS field_codes, lab.label AS field_name
FROM e LEFT JOIN lab ON lab.field_code = e.fc"""

LABEL_FIELDS_SQL = f"""WITH {_CONS}, lab AS ({_LABELS}),
p AS (SELECT code, contract_id,
             CASE WHEN field_codes IS NULL OR field_codes = '' THEN [NULL::VARCHAR]
                  ELSE list_distinct(string_split(field_codes, ', ')) END AS pieces FROM cons),
e AS (SELECT code, contract_id, list_sort(list_filter(pieces, lambda x: x IS NOT NULL)) AS field_codes,
             unnest(pieces) AS piece FROM p)
SELECT e.code, e.contract_id, e.field_codes, lab.label AS field_name FROM e LEFT JOIN lab ON lab.field_code = e.piece"""


def _catalog_after(partners: str, new_codes: str, stored: str) -> str:
    """Full SQL of the catalog after upserting ``partners`` onto ``stored``."""
    return f"""{_merged(partners, new_codes, stored)}, {_enriched(partners)},
e AS (SELECT m.*, unnest(CASE WHEN len(merged_codes) = 0 THEN [NULL::VARCHAR] ELSE merged_codes END) AS fc FROM m)
SELECT * FROM ({stored}) s WHERE s.code IS NULL OR s.code NOT IN (SELECT code FROM {partners})
UNION ALL
SELECT e.code, e.faculty, e.departments, enr.university, e.city, e.country, enr.longitude, enr.latitude, enr.url,
       e.merged_codes AS field_codes, lab.label AS field_name
FROM e LEFT JOIN lab ON lab.field_code = e.fc LEFT JOIN enr ON enr.code = e.code"""


IMPORT_BATCH_SQL = f"""WITH {_CONS}, {_catalog_after('cons', _SPLIT.format('x.field_codes'), _CATALOG)}"""

_FOLD = f"""
fold AS (SELECT code, l.faculty, l.departments, l.city, l.country, new_codes FROM (
           SELECT code, arg_max({{'faculty': faculty, 'departments': departments, 'city': city,
                                  'country': country}}, (submitted_at, batch_id)) AS l,
                  list_distinct(flatten(list({_SPLIT.format('field_codes')}))) AS new_codes
           FROM allb GROUP BY code))"""
_FOLDED = f"{_ALL_BATCHES},{_FOLD}"

IMPORT_BATCHES_IN_ORDER_SQL = f"""WITH {_FOLDED}, {_catalog_after('fold', 'x.new_codes', _CATALOG)}"""

UNDO_IMPORT_SQL = f"""WITH {_ALL_BATCHES.replace('allb AS', 'every AS')},
allb AS (SELECT * FROM every WHERE batch_id <> ({_LARGEST})),{_FOLD}, {_catalog_after('fold', 'x.new_codes', _CATALOG)}"""

_EMPTY_CATALOG = f"SELECT * FROM ({_CATALOG}) WHERE false"

REBUILD_CATALOG_SQL = f"""WITH {_FOLDED}, {_catalog_after('fold', 'x.new_codes', _EMPTY_CATALOG)}"""

IMPORT_PREVIEW_SQL = f"""WITH p AS (SELECT DISTINCT batch_id, code FROM agreements WHERE code IS NOT NULL AND {_LIVE}),
cat AS (SELECT code, count(*) AS n FROM partner_catalog WHERE code IS NOT NULL GROUP BY code),
{_enriched('p')}
SELECT b.batch_id, b.faculty, count(p.code) AS partners,
       count(p.code) FILTER (WHERE cat.n IS NULL) AS new_partners,
       coalesce(sum(cat.n), 0)::BIGINT AS replaced_rows,
       count(p.code) FILTER (WHERE p.code NOT IN (SELECT code FROM institutions WHERE code IS NOT NULL))
         AS unregistered,
       count(p.code) FILTER (WHERE enr.longitude IS NULL OR enr.latitude IS NULL) AS unlocated
FROM import_batches b LEFT JOIN p USING (batch_id) LEFT JOIN cat ON cat.code = p.code
LEFT JOIN enr ON enr.code = p.code
GROUP BY b.batch_id, b.faculty"""


def import_changes(spark: SparkSession, folder: str, batch_id: int | None = None,
                   catalog_path: str | None = None) -> DataFrame:
    """Per partner the batch names, what importing it would change in the stored catalog.

    Rows and faculty before and after, the field codes the partner gains, and whether
    its department list changes. Nothing is written: the batch's rows are built and
    compared with the stored rows of the same partners at partner grain.
    """
    tables = Tables(spark, folder)
    stored = read_catalog(spark, catalog_path or tables.catalog_path)
    effect = single_batch_effect(single_batch(tables, batch_id))
    rows = partner_rows(effect, stored, tables)
    after = rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows_after"), F.first("faculty").alias("faculty_after"),
        F.max("field_codes").alias("_codes_after"), F.max("departments").alias("_deps_after"))
    before = (stored.join(effect.select("code"), "code", "left_semi").groupBy("code").agg(
        F.count(F.lit(1)).alias("rows_before"), F.min("faculty").alias("faculty_before"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("field_codes")))).alias("_codes_before"),
        F.collect_set("departments").alias("_deps_before")))
    j = after.join(before, "code", "left")
    gained = F.array_except("_codes_after", F.coalesce("_codes_before", empty_list()))
    changed = ~F.coalesce((F.size("_deps_before") == 1) & (F.element_at("_deps_before", 1) == F.col("_deps_after")),
                          F.lit(False))
    return j.select("code", F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"), "rows_after",
                    "faculty_before", "faculty_after", F.array_sort(gained).alias("gained_field_codes"),
                    changed.alias("departments_changed"))


IMPORT_CHANGES_SQL = f"""WITH {_CONS}, {_merged('cons', _SPLIT.format('x.field_codes'), _CATALOG)},
cat AS ({_CATALOG}),
b AS (SELECT code, count(*) AS rows_before, min(faculty) AS faculty_before,
             list_sort(list_distinct(flatten(list(field_codes)))) AS codes_before,
             list_distinct(list(departments)) AS deps_before
      FROM cat WHERE code IN (SELECT code FROM cons) GROUP BY code)
SELECT m.code, coalesce(b.rows_before, 0) AS rows_before, greatest(len(m.merged_codes), 1) AS rows_after,
       b.faculty_before, m.faculty AS faculty_after,
       list_sort(list_filter(m.merged_codes, lambda x: NOT list_contains(coalesce(b.codes_before, []), x)))
         AS gained_field_codes,
       NOT coalesce(len(b.deps_before) = 1 AND b.deps_before[1] = m.departments, false) AS departments_changed
FROM m LEFT JOIN b USING (code)"""
