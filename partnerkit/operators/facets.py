"""Browse layer: facet choices, facet filter, display table and map markers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerkit import constants as C
from partnerkit.functions.text import category_color, popup_html

DISPLAY_COLUMNS = ["faculty", "departments", "university", "field_codes", "field_name", "country", "url", "code"]


def facet_predicate(df: DataFrame, selection: Mapping[str, Sequence[str]] | None) -> Column:
    """One predicate for a selection: OR within a facet, AND across facets.

    Scalar facets match exactly (null never matches); list facets match when any
    element is chosen. Empty choice lists and unknown columns are ignored; no
    selection keeps every row.
    """
    pred = F.lit(True)
    types = {f.name: f.dataType for f in df.schema.fields}
    for column, values in (selection or {}).items():
        values = [v for v in values]
        if column not in types or not values:
            continue
        if isinstance(types[column], T.ArrayType):
            chosen = F.array(*[F.lit(v) for v in values]).cast("array<string>")
            p = F.coalesce(F.exists(F.col(column), lambda x: F.array_contains(chosen, x)), F.lit(False))
        else:
            # Left bare so the scan can take it as a pushed filter; null rejects the row.
            p = F.col(column).isin(values)
        pred = pred & p
    return pred


def facet_filter(df: DataFrame, selection: Mapping[str, Sequence[str]] | None) -> DataFrame:
    """Rows passing the selection (see :func:`facet_predicate`)."""
    return df.filter(facet_predicate(df, selection))


def browse(catalog: DataFrame, selection: Mapping[str, Sequence[str]] | None) -> DataFrame:
    """The filtered display table: one row per passing row, repeats and unlocated rows kept."""
    return facet_filter(catalog, selection).select(*DISPLAY_COLUMNS)


def markers(catalog: DataFrame, selection: Mapping[str, Sequence[str]] | None,
            colors: Mapping[str, str] | None = None, default_color: str = C.DEFAULT_COLOR,
            escape: bool = False) -> DataFrame:
    """One marker per passing, located row, with a colour per faculty and popup HTML."""
    located = facet_filter(catalog, selection).filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return located.select(
        "code", "latitude", "longitude",
        category_color("faculty", dict(colors) if colors is not None else None, default_color).alias("color"),
        popup_html("university", "url", escape=escape).alias("popup"))


def _tag(facet: str):
    """Element function pairing a value with its facet name."""
    return lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value"))


def facet_values(catalog: DataFrame, facets: Sequence[str] = C.FACET_COLUMNS) -> DataFrame:
    """(facet, value, code) per catalog row and facet value, in one scan.

    A list facet yields each distinct element of a row once, and null for an empty
    list; null scalar values stay as null values.
    """
    types = {f.name: f.dataType for f in catalog.schema.fields}
    pairs = []
    for facet in facets:
        if isinstance(types[facet], T.ArrayType):
            vals = F.when(F.size(facet) > 0, F.array_distinct(F.col(facet))).otherwise(
                F.array(F.lit(None).cast("string")))
        else:
            vals = F.array(F.col(facet).cast("string"))
        pairs.append(F.transform(vals, _tag(facet)))
    return catalog.select("code", F.inline(F.concat(*pairs)))


def facet_options(catalog: DataFrame, facets: Sequence[str] = C.FACET_COLUMNS,
                  placeholder: str = C.NO_CHOICE) -> DataFrame:
    """Sorted choices per facet: the placeholder at position 0, values ascending, null last.

    Distinct values are found with one aggregate; the per-facet numbering runs on
    that small result only.
    """
    distinct = facet_values(catalog, facets).select("facet", "value").distinct()
    w = Window.partitionBy("facet").orderBy(F.asc_nulls_last("value"))
    numbered = distinct.select("facet", F.row_number().over(w).alias("position"), "value")
    spark = catalog.sparkSession
    first = spark.createDataFrame([(f, 0, placeholder) for f in facets], "facet string, position int, value string")
    return first.unionByName(numbered)


def publish_page(catalog: DataFrame, selection: Mapping[str, Sequence[str]] | None, path: str) -> DataFrame:
    """Write the filtered ``table``, all ``facets`` choices and the ``markers`` to new folders under ``path``.

    Returns one row per part with the number of rows written. Parquet keeps null, empty text and
    empty lists apart, and a part without rows keeps its columns.
    """
    spark = catalog.sparkSession
    parts = {"table": browse(catalog, selection), "facets": facet_options(catalog), "markers": markers(catalog, selection)}
    for name, rows in parts.items():
        rows.write.parquet(f"{path}/{name}")
    return spark.createDataFrame([(name, spark.read.parquet(f"{path}/{name}").count()) for name in parts],
                                 "part string, rows long")
