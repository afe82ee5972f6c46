"""The stored catalog: reading its spreadsheet text layout, typed snapshots, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerkit.constants import CATALOG_HEADERS
from partnerkit.functions.text import decimal_text, join_list, split_list
from partnerkit.schemas import CATALOG, CATALOG_COLUMNS, CATALOG_TEXT
from partnerkit.session import path_exists
from partnerkit.sources.buckets import stored_buckets
from partnerkit.sources.workbooks import conform_columns, read_workbooks

# Delimited-sheet options that keep every value verbatim: blanks at either end stay and
# quotes are escaped by doubling. Empty text is written as "" and null as nothing.
_CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False}
# What the reader gives for "" before it is turned back into empty text; no cell holds it.
_EMPTY_MARK = "\u0001"


def empty_catalog(spark: SparkSession) -> DataFrame:
    """An empty typed catalog."""
    return spark.range(1).filter(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in CATALOG])


# Decimal text, scientific notation allowed; blanks at either end are tolerated.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _sql_number(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


# Reference SQL (DuckDB) of read_catalog over the stored table ``partner_catalog``.
READ_CATALOG_SQL = f"""
SELECT code, faculty,
       coalesce(list_filter(string_split(departments, ', '), lambda x: x <> ''), []) AS departments,
       university, city, country, {_sql_number('longitude')} AS longitude, {_sql_number('latitude')} AS latitude,
       url, coalesce(list_filter(string_split(field_codes, ', '), lambda x: x <> ''), []) AS field_codes,
       field_name
FROM partner_catalog
"""


def number_or_null(c: str):
    """The double a decimal text stands for; null for null or any text that is not a number."""
    return F.when(F.col(c).rlike(_NUMBER), F.col(c).try_cast("double"))


def parse_catalog(text: DataFrame) -> DataFrame:
    """Turn the stored text layout into typed columns.

    Lists are split at each exact ``", "`` with empty pieces dropped (null or empty
    text gives an empty array); coordinates are read as doubles, scientific notation
    allowed, and text that is not a number gives null. Other columns stay verbatim.
    """
    return text.select(
        "code", "faculty",
        split_list("departments").alias("departments"),
        "university", "city", "country",
        number_or_null("longitude").alias("longitude"),
        number_or_null("latitude").alias("latitude"),
        "url",
        split_list("field_codes").alias("field_codes"),
        "field_name",
    )


def catalog_text(catalog: DataFrame) -> DataFrame:
    """The typed catalog in the stored text layout: lists joined, coordinates as decimal text."""
    return catalog.select(
        "code", "faculty", join_list("departments").alias("departments"),
        "university", "city", "country",
        decimal_text("longitude").alias("longitude"), decimal_text("latitude").alias("latitude"),
        "url", join_list("field_codes").alias("field_codes"), "field_name",
    )


def read_catalog(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the stored catalog into typed columns.

    The catalog may be a workbook (``.xlsx``), Parquet in the stored text layout, a typed
    snapshot written by a job (told apart by the Parquet schema, read from the file footers
    only) or a table in buckets, so jobs can be chained on each other's output. Without a path, or when nothing is
    stored there, the result is an empty typed catalog.
    """
    if path is None or not path_exists(spark, path):
        return empty_catalog(spark)
    if path.endswith(".xlsx"):
        return parse_catalog(conform_columns(read_workbooks(spark, path, list(CATALOG_HEADERS)), CATALOG_HEADERS))
    if found := stored_buckets(spark, path):
        return found[0].read(found[1])
    stored = spark.read.parquet(path).schema
    if "departments" in stored.fieldNames() and isinstance(stored["departments"].dataType, T.ArrayType):
        return read_snapshot(spark, path)
    return parse_catalog(spark.read.schema(CATALOG_TEXT).parquet(path))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed catalog snapshot written by :func:`write_snapshot`."""
    return spark.read.schema(CATALOG).parquet(path)


def write_snapshot(catalog: DataFrame, path: str) -> str:
    """Write a typed catalog snapshot to a new location; an existing path is refused.

    A catalog is never written over the files it is being read from.
    """
    spark = catalog.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"refusing to overwrite {path}")
    catalog.select(*CATALOG_COLUMNS).write.parquet(path)
    return path


def export_catalog_sheet(catalog: DataFrame, path: str, single_file: bool = True,
                         sep: str = ";") -> str:
    """Write the catalog as a UTF-8 delimited sheet with a header row, in the text layout.

    By default it is one file, as spreadsheet users expect: only the write is then a
    single task. The path must not exist yet.
    """
    spark = catalog.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"refusing to overwrite {path}")
    text = catalog_text(catalog)
    if single_file:
        text = text.repartition(1)
    (text.write.options(**_CSV_OPTIONS).option("sep", sep).option("encoding", "UTF-8").csv(path))
    return path


def read_sheet_text(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Rows of a sheet written by :func:`export_catalog_sheet`, in the text layout.

    A cell may hold line breaks, so one task reads a file; its rows are then dealt out for the work on them.
    """
    rows = (spark.read.schema(CATALOG_TEXT).options(**_CSV_OPTIONS).option("sep", sep)
            .option("multiLine", True).option("emptyValue", _EMPTY_MARK).csv(path)
            .repartition(spark.sparkContext.defaultParallelism))
    return rows.select(*[F.when(F.col(c) == _EMPTY_MARK, "").otherwise(F.col(c)).alias(c) for c in rows.columns])


def read_catalog_sheet(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a sheet written by :func:`export_catalog_sheet` back into a typed catalog."""
    if not path_exists(spark, path):
        return empty_catalog(spark)
    return parse_catalog(read_sheet_text(spark, path, sep))
