"""Erase lists: uploaded key files and their lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerkit import constants as C
from partnerkit.functions.text import strip_one_cr

# File types an erase list may have.
KEY_LIST_TYPES = (".txt", ".xlsx")


def accepted_list(list_name: Column | str = "list_name") -> Column:
    """Whether a list's file name has an accepted type (by its final extension)."""
    c = F.col(list_name) if isinstance(list_name, str) else list_name
    return c.endswith(KEY_LIST_TYPES[0]) | c.endswith(KEY_LIST_TYPES[1])


def check_list_name(name: str) -> None:
    """Reject a list whose file type is not accepted."""
    if not name.endswith(KEY_LIST_TYPES):
        raise ValueError(f"erase list {name!r} is of an unreadable file type; use .txt or .xlsx")


def key_lines_to_codes(key_lines: DataFrame) -> DataFrame:
    """Partner codes of the accepted lists' lines: one trailing carriage return removed, nothing else."""
    return (key_lines.filter(accepted_list())
            .select("line_id", "list_name", strip_one_cr("line").alias("code")))


def rejected_lists(key_lines: DataFrame) -> DataFrame:
    """Names of uploaded lists whose file type is not accepted."""
    return key_lines.filter(~accepted_list()).select("list_name").distinct()


def read_key_file(spark: SparkSession, path: str, key_column: str = C.KEY_LIST_HEADER) -> DataFrame:
    """Read one uploaded erase list from a file, as a ``code`` column.

    A ``.txt`` list gives one code per line (a trailing carriage return removed);
    a ``.xlsx`` list gives the values of its key column. Other types are rejected.
    """
    check_list_name(path)
    if path.endswith(".txt"):
        return spark.read.text(path).select(strip_one_cr("value").alias("code"))
    from partnerkit.sources.workbooks import read_workbooks
    return read_workbooks(spark, path, [key_column]).select(F.col(key_column).alias("code"))
