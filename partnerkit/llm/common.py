"""Helpers shared by the corpus operators: Arrow-batched text functions, lineage cuts, name clashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from partnerkit.session import new_work_dir, work_root

ROWS_AT_ONCE = 1000


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared checkpoint folder."""
    work_root(df.sparkSession)  # local sessions without a checkpoint folder get one here
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that it is computed once.

    Column by column it takes much less space than a checkpoint, and later steps read only what they need.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Give every row a number of its own, stored with the row so that it is the same each time it is read."""
    path = new_work_dir(df.sparkSession, "rows")
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_key(text_col: str) -> Column:
    """A 128-bit hash of a text, as text; null counts as empty. Rows with equal texts share it."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.md5(text.cast("binary"))


def id_hash_mod(id_col: str, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus`` (null ids count as empty text)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % modulus


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of ``ROWS_AT_ONCE`` rows, so that few texts are Python objects at a time."""
    for batch in batches:
        yield from (batch.slice(at, ROWS_AT_ONCE) for at in range(0, len(batch), ROWS_AT_ONCE))


def map_texts(df: DataFrame, text_col: str, keep: list[str], fields: list[StructField],
              compute: Callable[[list[bytes | None]], list]) -> DataFrame:
    """Add columns that Python computes from whole texts, one Arrow batch at a time.

    ``compute`` takes the texts of a batch as UTF-8 bytes (null: None) and returns one
    list or numpy array per field. The result has the columns ``keep`` and then
    ``fields``; a kept column that has the name of a new one gives way to it.
    """
    names = {f.name for f in fields}
    keep = [c for c in keep if c not in names]
    schema = StructType([df.schema[c] for c in keep] + [StructField(f.name, f.dataType, True) for f in fields])
    types = [to_arrow_type(f.dataType) for f in fields]
    at, sent = (keep.index(text_col), keep) if text_col in keep else (len(keep), [*keep, text_col])
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            made = [pa.array(v, type=t, from_pandas=False) for v, t in zip(compute(texts), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *made], names=schema.names)

    return df.select(*[F.col(f"`{c}`") for c in sent]).mapInArrow(run, schema)
