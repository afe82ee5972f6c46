"""Text and list column expressions of the catalog's conventions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from partnerkit import constants as C

# Unicode white space (the White_Space property), spelled out so that Java and RE2
# regular expressions agree on it.
_TRAILING_WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(fullname: Column | str = "fullname") -> Column:
    """A contract is live unless its internal name is null or exactly the cancel marker."""
    c = col_(fullname)
    return c.isNotNull() & (c != F.lit(C.CANCELLED))


def strip_spaces(c: Column | str) -> Column:
    """Remove every U+0020, inner ones too; other blanks stay."""
    return F.translate(col_(c), " ", "")


def split_exact(c: Column | str, sep: str = C.LIST_SEPARATOR) -> Column:
    """Split at each exact occurrence of ``sep``; pieces are not trimmed."""
    return F.split(col_(c), re.escape(sep), -1)


def split_list(c: Column | str, sep: str = C.LIST_SEPARATOR) -> Column:
    """Split stored list text into an array, dropping empty pieces.

    Null text gives an empty array, never null; order and repeats are kept.
    """
    return F.coalesce(F.filter(split_exact(c, sep), lambda x: x != F.lit("")),
                      F.array().cast("array<string>"))


def contract_tokens(fullname: Column | str = "fullname") -> Column:
    """Department tokens of an internal contract name.

    Spaces are removed, the text is split at commas, the leading partner code is
    dropped and so are empty tokens: ``"X C1, KMA,KI"`` gives ``[KMA, KI]``.
    """
    parts = F.split(strip_spaces(fullname), ",", -1)
    return F.filter(F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))), lambda x: x != F.lit(""))


def first_token(fullname: Column | str = "fullname") -> Column:
    """The partner code that starts an internal contract name (spaces removed)."""
    return F.substring_index(strip_spaces(fullname), ",", 1)


def clean_label(c: Column | str) -> Column:
    """Drop 'not elsewhere classified' suffixes anywhere, then trailing white space."""
    no_suffix = F.regexp_replace(col_(c), C.LABEL_SUFFIX_PATTERN, "")
    return F.regexp_replace(no_suffix, _TRAILING_WHITE_SPACE, "")


def ensure_scheme(c: Column | str, scheme: str = C.DEFAULT_SCHEME) -> Column:
    """Prefix ``scheme`` unless the value starts with ``http`` (case-sensitive); null stays null."""
    c = col_(c)
    return F.when(c.startswith("http"), c).otherwise(F.concat(F.lit(scheme), c))


def normalize_text(c: Column | str) -> Column:
    """Match key of free text: blanks removed at both ends, lower-cased."""
    return F.lower(F.trim(col_(c)))


def normalize_code(c: Column | str) -> Column:
    """Normal form of a partner code: blanks removed at both ends, upper-cased."""
    return F.upper(F.trim(col_(c)))


def join_list(c: Column | str, sep: str = C.LIST_SEPARATOR) -> Column:
    """Join a list column into stored text; an empty list gives an empty string."""
    return F.array_join(col_(c), sep)


def strip_one_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return and nothing else."""
    return F.regexp_replace(col_(c), "\r\\z", "")


def html_escape(c: Column) -> Column:
    """Escape the characters that are special in HTML text and attributes."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def popup_html(name: Column | str, url: Column | str, escape: bool = False) -> Column:
    """Marker popup: the name in bold and a link to the website.

    By default values are inserted verbatim and a null prints as ``None``, which is
    what the map page shows; ``escape=True`` escapes HTML and prints nulls as empty.
    """
    name, url = col_(name), col_(url)
    if escape:
        n, u = html_escape(F.coalesce(name, F.lit(""))), html_escape(F.coalesce(url, F.lit("")))
    else:
        n, u = F.coalesce(name, F.lit("None")), F.coalesce(url, F.lit("None"))
    return F.concat(F.lit("<strong>"), n, F.lit("</strong><br><a href='"), u,
                    F.lit("' target='_blank'>"), u, F.lit("</a>"))


def category_color(c: Column | str, mapping: dict[str, str] | None = None,
                   default: str = C.DEFAULT_COLOR) -> Column:
    """Colour of a category from a literal map, with a default for the rest."""
    mapping = C.FACULTY_COLORS if mapping is None else mapping
    if not mapping:
        return F.lit(default)
    lit_map = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lit_map, col_(c)), F.lit(default))


def decimal_text(c: Column | str) -> Column:
    """Plain decimal text of a double, without exponent, that reads back as the same value.

    Spark prints very small and very large doubles in scientific notation
    (``1.0E-4``). The shortest round-trip digits are taken from that text and the
    decimal point is moved instead: ``1.0E-4`` gives ``0.0001``, ``14.25`` stays,
    ``14.0`` gives ``14`` and ``1.0E7`` gives ``10000000``. Null stays null; NaN and infinities
    stay as printed.
    """
    def moved(p: Column) -> Column:
        """The digits of a text in scientific notation, which has one before the point, with the point in its place."""
        digits, point = p["digits"], p["exponent"] + 1
        plain = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
                 .when(point >= F.length(digits), F.rpad(digits, point, "0"))
                 .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))))
        return F.concat(p["sign"], plain)

    s = col_(c).cast("string")
    mantissa = F.substring_index(s, "E", 1)
    parts = F.struct(F.when(s.startswith("-"), "-").otherwise("").alias("sign"),
                     F.regexp_replace(F.translate(mantissa, "-.", ""), "(?<=.)0+$", "").alias("digits"),
                     F.substring_index(s, "E", -1).try_cast("int").alias("exponent"))
    # A lambda evaluates the parts once; written out, they would be repeated in every place that uses them.
    return F.when(s.contains("E"), F.transform(F.array(parts), moved)[0]).otherwise(F.regexp_replace(s, r"\.0$", ""))


def empty_list() -> Column:
    """An empty array of strings."""
    return F.array().cast("array<string>")
