"""Command line for the catalog jobs (works with ``python -m partnerkit`` and spark-submit).

    python -m partnerkit import-files --workbooks PATH --faculty PřF --registry X.xlsx --labels X.xlsx
                                      --departments X.csv [--places X.csv] [--catalog P]
    python -m partnerkit import-workbooks --folder DIR --workbooks PATH --faculty PřF [--catalog P]
    python -m partnerkit import-batch --folder DIR --batch-id ID [--catalog P]
    python -m partnerkit import-all --folder DIR --store PATH [--batches-per-step N] [--from-empty]
    python -m partnerkit import-submissions --folder DIR --workbooks DIR --registry X.xlsx --labels X.xlsx --departments DIR
                                            [--catalog X.xlsx] [--store PATH]
    python -m partnerkit erase-file --folder DIR --key-file PATH [--catalog P]
    python -m partnerkit refresh --folder DIR [--catalog P]
    python -m partnerkit export-sheet --catalog P --output PATH
    python -m partnerkit to-buckets --catalog P --output PATH
    python -m partnerkit browse --catalog P --output PATH [--choose faculty=PřF] [--choose country=...]
    python -m partnerkit markers --catalog P --output PATH [--choose ...]
    python -m partnerkit choices --catalog P --output PATH
    python -m partnerkit publish --catalog P --output PATH [--choose ...]

``--folder`` holds the input tables (``<table>.parquet``); ``--catalog`` is the catalog to
start from (none for ``import-submissions`` means an empty one), a workbook or a folder that a job wrote (the folder's ``partner_catalog.parquet`` by
default). Every job writes to a new location and prints where, with what it reports. ``to-buckets`` stores
a catalog so that later imports and erases with ``--catalog PATH`` write only what they change. ``browse``
(the filtered table), ``markers`` and ``choices`` (of every facet) write JSON lines; ``publish`` writes
all three as Parquet folders ``table``, ``markers`` and ``facets``.
"""

from __future__ import annotations

import argparse
import json

from partnerkit.session import build_session

IMPORT_FILES = ("import-files",)
FOLDER_JOBS = ("import-submissions", "import-workbooks", "import-batch", "import-all", "erase-file", "refresh")
CATALOG_JOBS = ("export-sheet", "to-buckets", "browse", "markers", "choices", "publish")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="partnerkit")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in (*IMPORT_FILES, *FOLDER_JOBS, *CATALOG_JOBS):
        p = sub.add_parser(name)
        p.add_argument("--catalog")
        if name not in IMPORT_FILES:
            p.add_argument("--folder", required=name in FOLDER_JOBS)
        if name in CATALOG_JOBS:
            p.add_argument("--output", required=True)
        if name in ("import-files", "import-workbooks", "import-submissions"):
            p.add_argument("--workbooks", required=True)
        if name in ("import-files", "import-workbooks"):
            p.add_argument("--faculty", required=True)
        if name in ("browse", "markers", "publish"):
            p.add_argument("--choose", action="append", default=[], metavar="COLUMN=VALUE")
    for name in ("--registry", "--labels", "--departments"):
        sub.choices["import-files"].add_argument(name, required=True)
        sub.choices["import-submissions"].add_argument(name, required=True)
    sub.choices["import-submissions"].add_argument("--store")
    sub.choices["import-files"].add_argument("--places")
    sub.choices["import-batch"].add_argument("--batch-id", type=int)
    sub.choices["import-all"].add_argument("--store", required=True)
    sub.choices["import-all"].add_argument("--batches-per-step", type=int)
    sub.choices["import-all"].add_argument("--from-empty", action="store_true")
    sub.choices["erase-file"].add_argument("--key-file", required=True)
    return parser


def main(argv: list[str] | None = None) -> dict:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command in CATALOG_JOBS and not (args.catalog or args.folder):
        parser.error("--catalog or --folder is required")

    spark = build_session()
    from partnerkit.operators import facets
    from partnerkit.plans import erase, imports, upkeep
    from partnerkit.schemas import CATALOG
    from partnerkit.sources.buckets import BucketTable
    from partnerkit.sources.catalog import export_catalog_sheet, read_catalog
    from partnerkit.sources.tables import Tables

    if args.command == "import-submissions":
        tables = Tables(spark, args.folder)
        r = imports.import_submissions(
            spark, args.store, workbooks=args.workbooks, submissions=tables.import_batches, registry=args.registry, labels=args.labels,
            departments=args.departments, places=tables.places, catalog=args.catalog)
        out = {"catalog": r.version, "steps": r.steps_run, "finished": r.finished}
    elif args.command.startswith("import-") and args.command != "import-all":
        if args.command == "import-files":
            r = imports.run_import_files(spark, args.workbooks, args.faculty, args.registry, args.labels,
                                         args.departments, args.places, args.catalog)
        elif args.command == "import-workbooks":
            r = imports.run_import_workbooks(spark, args.folder, args.workbooks, args.faculty, catalog_path=args.catalog)
        else:
            r = imports.run_import_batch(spark, args.folder, args.batch_id, args.catalog)
        out = {"catalog": r.path, "rows_without_point": r.rows_without_point,
               "skipped_without_code": r.skipped_without_code}
    elif args.command == "import-all":
        r = imports.run_batches_in_order(spark, args.folder, args.store, "empty" if args.from_empty else "stored",
                                         args.catalog, args.batches_per_step)
        out = {"catalog": r.version, "steps": r.steps_run, "finished": r.finished}
    elif args.command == "erase-file":
        r = erase.run_erase_file(spark, args.folder, args.key_file, args.catalog)
        out = {"catalog": r.path, "removed_rows": r.removed_rows}
    elif args.command == "refresh":
        r = upkeep.run_refresh(spark, args.folder, args.catalog)
        out = {"catalog": r.path, "rows_without_point": r.rows_without_point}
    else:
        cat = read_catalog(spark, args.catalog or Tables(spark, args.folder).catalog_path)
        if args.command == "export-sheet":
            out = {"sheet": export_catalog_sheet(cat, args.output)}
        elif args.command == "to-buckets":
            out = {"catalog": args.output, "version": BucketTable(spark, args.output, CATALOG).create(cat)}
        else:
            chosen: dict[str, list[str]] = {}
            for choice in getattr(args, "choose", []):
                column, _, value = choice.partition("=")
                chosen.setdefault(column, []).append(value)
            if args.command == "publish":
                out = {"page": args.output, **dict(facets.publish_page(cat, chosen, args.output).collect())}
            else:
                rows = (facets.facet_options(cat) if args.command == "choices" else
                        facets.browse(cat, chosen) if args.command == "browse" else facets.markers(cat, chosen))
                rows.write.json(args.output)
                out = {"rows": args.output}
    print(json.dumps(out, ensure_ascii=False))
    return out


if __name__ == "__main__":
    main()
