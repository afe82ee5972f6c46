"""Small tables built by the tests, written as Parquet folders the jobs can read."""

from __future__ import annotations

import datetime as dt
import os

from partnerkit.schemas import TABLE_SCHEMAS

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table (rows as tuples in schema order) as ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name)
        if rows is None:
            if name == "partner_catalog":
                continue
            rows = []
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def worked_example(spark, folder: str) -> str:
    """The worked import example: faculty PřF with departments KMA, KI and KFY.

    Partner codes, names and places are invented for the test.
    """
    batch = 1
    agreements = [
        (1, batch, "w.xlsx", 2, "D ALPHA01", "alpha", "Berlin", "DE", "0541, 0613", "D ALPHA01, KMA, KI", ts(2)),
        (2, batch, "w.xlsx", 3, "D ALPHA01", "alpha", "Berlin", "DE", "0533", "D ALPHA01, KFY,KMA", ts(2)),
        (3, batch, "w.xlsx", 4, "E BETA01", "beta", "Jaen", "ES", "0533", "E BETA01, všechny katedry", ts(2)),
        (4, batch, "w.xlsx", 5, "F GAMMA01", "gamma", "Paris", "FR", "0541", "STORNO", ts(2)),
        (5, batch, "w.xlsx", 6, "PL DELTA01", "delta", "Krakow", "PL", "9999", "PL DELTA01", ts(2)),
        (6, batch, "w.xlsx", 7, "I EPS01", "eps", "Roma", "IT", "0541", None, ts(2)),
    ]
    return write_tables(spark, folder, {
        "agreements": agreements,
        "import_batches": [(batch, "PřF", "w.xlsx", ts(1))],
        "institutions": [
            ("D ALPHA01", "Alpha", "http://alpha.example", "Main 1", "Berlin", "DE"),
            ("E BETA01", "Beta", "www.beta.example", "Plaza 2", "Jaen", "ES"),
        ],
        "places": [
            (10, "Alpha", None, "Berlin", "DE", 51.0, 13.5, 0),
            (11, None, "Plaza 2", "Jaen", "ES", 37.75, -3.75, 0),
            (12, "Alpha", None, "Berlin", "DE", 50.0, 10.0, 1),
        ],
        "field_labels": [("0222", "Historie"), ("0533", "Fyzika"), ("0541", "Matematika – obory d. n."),
                         ("0613", "Software")],
        "org_units": [
            (1, "KMA", "Katedra matematiky", "K", "PřF", 0),
            (2, "KI", "Katedra informatiky", "K", "PřF", 1),
            (3, "KFY", "katedra fyziky", "K", "PřF", 2),
            (4, "KX", "KATEDRA X", "K", "PřF", 3),
            (5, "CI", "Centrum informací", "K", "PřF", 4),
            (6, "UB", "Katedra biologie", "U", "PřF", 5),
        ],
        "partner_catalog": [
            ("D ALPHA01", "FF", "KHI", "Alpha", "Berlin", "DE", "13.5", "51.0", "http://alpha.example", "0222",
             "Historie"),
            ("F GAMMA01", "FF", "KHI", "Gamma", "Paris", "FR", None, None, None, "0541", "Matematika"),
        ],
        "key_lines": [],
    })
