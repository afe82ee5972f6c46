"""Workbooks (XLSX) and delimited department lists as DataFrames.

A directory of workbooks is read with the ``binaryFile`` source, one workbook per
input row, and decoded on the executors by ``mapInPandas``: a workbook cannot be
split, so the work scales by file. Only the first sheet is read; its first row is
the header. Where that sheet is full to its last row, the next one goes on with it if it has the same header. Every value comes out as text (numbers as written in the cell), so the
caller decides types; codes with leading zeros survive only if the sheet stored
them as text.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerkit import constants as C
from partnerkit.schemas import PLACES

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
ROWS_AT_ONCE = 10_000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """The text of a string item, plain or in runs; reading aids above the text (phonetic runs) are no part of it."""
    return _plain("".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in node.iterfind(path, _NS)))


def _plain(text: str) -> str:
    """Undo the escapes that workbooks use for characters that XML cannot hold."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def _sheet_paths(z: zipfile.ZipFile) -> list[str]:
    """The parts that hold the sheets, in the order of the workbook."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.get("Id"): rel.get("Target") for rel in rels.findall("rel:Relationship", _NS)}
    found = [targets.get(sheet.get(f"{{{_NS['r']}}}id")) for sheet in wb.findall("m:sheets/m:sheet", _NS)]
    if not found or found[0] is None:
        raise ValueError("workbook has no first sheet")
    return [target.lstrip("/") if target.startswith("/") else "xl/" + target for target in found if target]


def _elements(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The elements of one name in a part of the workbook, one at a time; those that were read are let go."""
    wanted, parents = f"{{{_NS['m']}}}{tag}", []
    with z.open(part) as f:
        for event, node in ET.iterparse(f, ("start", "end")):
            if event == "start":
                parents.append(node)
                continue
            parents.pop()
            if node.tag == wanted:
                yield node
                parents[-1].clear()


def workbook_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for every non-empty row of the first sheet, in order.

    A full sheet is continued by the next one if that repeats its header; the row numbers then go on.
    The sheet is parsed as it is read, so memory holds its packed bytes, its table of shared strings and one row.
    """
    z, before, header = zipfile.ZipFile(io.BytesIO(content)), 0, None
    shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in z.namelist() else []
    for path in _sheet_paths(z):
        last, rows = 0, _sheet_rows(z, path, shared)
        if header is None:
            first = next(rows, None)
            if first is None:
                return
            last, header = first
            yield first
        elif next(rows, (0, None))[1] != header:
            return
        for last, values in rows:
            yield before + last, values
        if last < C.MOST_ROWS:
            return
        before += last


def _sheet_rows(z: zipfile.ZipFile, path: str, shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for every non-empty row of one sheet."""
    last = 0
    for row in _elements(z, path, "row"):
        last = int(row.get("r") or last + 1)
        values: dict[int, str] = {}
        for pos, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            kind = cell.get("t", "n")
            v = cell.find("m:v", _NS)
            if kind == "s" and v is not None:
                values[col] = shared[int(v.text)]
            elif kind == "inlineStr":
                node = cell.find("m:is", _NS)
                values[col] = _text(node) if node is not None else ""
            elif kind == "b" and v is not None:
                values[col] = "TRUE" if v.text == "1" else "FALSE"
            elif v is not None and v.text is not None:
                values[col] = _plain(v.text)
        if values:
            yield last, values


def _decoder(columns: Sequence[str]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = workbook_rows(bytes(content))
                header = {text.strip(): col for col, text in next(rows, (0, {}))[1].items()}
                missing = [name for name in columns if name not in header]
                if missing:
                    raise ValueError(f"{path} has no column {', '.join(map(repr, missing))}")
                picks = [header[name] for name in columns]
                while part := [[path, row_no] + [values.get(c) or None for c in picks] for row_no, values in islice(rows, ROWS_AT_ONCE)]:
                    yield pd.DataFrame(part, columns=["source_path", "row_no", *columns])
    return decode


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` workbook under ``path``.

    Output: ``source_path``, ``row_no`` (sheet row number, header is row 1) and the
    requested header columns as text (null when the cell is missing or empty). A workbook without
    one of the headers raises an error that names the file and the header.
    """
    schema = T.StructType([T.StructField("source_path", T.StringType()), T.StructField("row_no", T.IntegerType())]
                          + [T.StructField(c, T.StringType()) for c in columns])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", True).load(path).select("path", "content"))
    return files.mapInPandas(_decoder(list(columns)), schema)


def conform_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source headers to canonical names and keep only the mapped columns (plus row ids)."""
    keep = [c for c in ("source_path", "row_no") if c in df.columns]
    return df.select(*keep, *[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def read_contract_workbooks(spark: SparkSession, path: str, batch_id: int,
                            mapping: Mapping[str, str] = C.CONTRACT_HEADERS) -> DataFrame:
    """Contract rows of the workbooks under ``path`` in the contract-table layout.

    Each workbook is a batch of its own: ``batch_id`` for the first by path, then one more for
    each. ``contract_id`` is derived from the batch and the sheet row, so it is unique and
    increases with the row number within a batch; ``loaded_at`` is the read time.
    """
    # One row per uploaded file name, few enough to number in one place.
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True)
             .load(path).select(F.col("path").alias("source_path")))
    numbered = files.withColumn("batch_id", F.lit(batch_id).cast("long") - 1
                                + F.row_number().over(Window.orderBy("source_path")))
    raw = conform_columns(read_workbooks(spark, path, list(mapping)), mapping).join(numbered, "source_path")
    return _contract_rows(raw)


def _contract_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        (F.col("batch_id") * F.lit(10_000_000) + F.col("row_no")).alias("contract_id"), "batch_id",
        F.regexp_extract("source_path", r"([^/]+)$", 1).alias("source_file"),
        "row_no", "code", "supplied_name", "city", "country", "field_codes", "fullname",
        F.current_timestamp().alias("loaded_at"))


def read_registry_workbooks(spark: SparkSession, path: str,
                            mapping: Mapping[str, str] = C.REGISTRY_HEADERS) -> DataFrame:
    """The institution registry from workbooks, in the registry-table layout."""
    return conform_columns(read_workbooks(spark, path, list(mapping)), mapping).drop("source_path", "row_no")


def read_field_label_workbooks(spark: SparkSession, path: str,
                               mapping: Mapping[str, str] = C.FIELD_LABEL_HEADERS) -> DataFrame:
    """The study-field classification from workbooks."""
    return conform_columns(read_workbooks(spark, path, list(mapping)), mapping).drop("source_path", "row_no")


def read_submitted_workbooks(spark: SparkSession, path: str, mapping: Mapping[str, str] = C.CONTRACT_HEADERS) -> DataFrame:
    """Contract rows of submitted workbooks in the contract-table layout.

    Every submission has a folder of its own under ``path``, named by its batch id, so workbooks with
    the same file name or the same partners stay apart. ``contract_id`` is derived from the batch and the sheet row.
    """
    raw = conform_columns(read_workbooks(spark, path, list(mapping)), mapping)
    return _contract_rows(raw.withColumn("batch_id", F.regexp_extract("source_path", r"([0-9]+)/[^/]+$", 1).cast("long")))


def read_place_list(spark: SparkSession, path: str) -> DataFrame:
    """A gazetteer (UTF-8, ``;``-separated, with the columns of the places table in any order)."""
    raw = spark.read.options(header=True, sep=";", encoding="UTF-8", inferSchema=False).csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in PLACES])


def read_department_lists(spark: SparkSession, path: str, mapping: Mapping[str, str] = C.DEPARTMENT_LIST_HEADERS) -> DataFrame:
    """The unit lists of all faculties in the org-units layout, one list for each faculty and unit type.

    They lie under ``path`` in folders ``faculty=.../unit_type=...``; ``position`` keeps the order of each list.
    """
    raw = (spark.read.options(header=True, sep=";", encoding="UTF-8", escape='"', inferSchema=False, ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False).csv(path))
    missing = [name for name in mapping if name not in raw.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(map(repr, missing))}")
    line = F.monotonically_increasing_id()
    in_list = Window.partitionBy("faculty", "unit_type").orderBy("unit_id")
    return (raw.select(line.alias("unit_id"), *[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()],
                       F.col("unit_type").cast("string").alias("unit_type"), F.col("faculty").cast("string").alias("faculty"))
            .withColumn("position", F.row_number().over(in_list)))


def read_department_list(spark: SparkSession, path: str, faculty: str,
                         unit_type: str = C.DEPARTMENT_UNIT_TYPE,
                         mapping: Mapping[str, str] = C.DEPARTMENT_LIST_HEADERS) -> DataFrame:
    """A faculty's unit list (UTF-8, ``;``-separated, header row) in the org-units layout.

    The list is what the university's directory service returns for one faculty
    and unit type, so both are added as columns; ``position`` keeps the file order.
    """
    # Without inference every column is read as text; the header decides which exist.
    raw = (spark.read.option("header", True).option("sep", ";").option("encoding", "UTF-8")
           .option("inferSchema", False).csv(path))
    return raw.select(
        F.monotonically_increasing_id().alias("unit_id"),
        *[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()],
        F.lit(unit_type).alias("unit_type"), F.lit(faculty).alias("faculty"),
        F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).cast("int").alias("position"))

