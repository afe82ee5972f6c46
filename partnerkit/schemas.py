"""Declared schemas of every input and of the typed catalog.

Inputs are never read with schema inference: inference would turn study-field codes
such as ``0541`` into numbers and drop their leading zeros.
"""

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One row per contract row read from a submitted workbook.
AGREEMENTS = _schema(
    ("contract_id", L), ("batch_id", L), ("source_file", S), ("row_no", I), ("code", S),
    ("supplied_name", S), ("city", S), ("country", S), ("field_codes", S), ("fullname", S),
    ("loaded_at", TS),
)

# One row per submission of a workbook under a home faculty.
IMPORT_BATCHES = _schema(("batch_id", L), ("faculty", S), ("source_file", S), ("submitted_at", TS))

# The institution registry.
INSTITUTIONS = _schema(
    ("code", S), ("legal_name", S), ("website_url", S), ("street", S), ("city", S), ("country_cd", S),
)

# The gazetteer: named places and street addresses with a point and a priority (0 best).
PLACES = _schema(
    ("place_id", L), ("name", S), ("street", S), ("city", S), ("country_code", S),
    ("latitude", D), ("longitude", D), ("priority", I),
)

# The study-field classification.
FIELD_LABELS = _schema(("field_code", S), ("label", S))

# The university's organisational units.
ORG_UNITS = _schema(
    ("unit_id", L), ("abbr", S), ("name", S), ("unit_type", S), ("faculty", S), ("position", I),
)

# Lines of uploaded erase lists.
KEY_LINES = _schema(("line_id", L), ("list_name", S), ("line_no", I), ("line", S))

# The catalog as stored in its spreadsheet layout: every column is text, lists are
# joined with ", " and coordinates are decimal text.
CATALOG_TEXT = _schema(
    ("code", S), ("faculty", S), ("departments", S), ("university", S), ("city", S),
    ("country", S), ("longitude", S), ("latitude", S), ("url", S), ("field_codes", S),
    ("field_name", S),
)

# The typed catalog every job works on: one row per (partner, study field).
CATALOG = T.StructType([
    T.StructField("code", S, True),
    T.StructField("faculty", S, True),
    T.StructField("departments", T.ArrayType(S, True), True),
    T.StructField("university", S, True),
    T.StructField("city", S, True),
    T.StructField("country", S, True),
    T.StructField("longitude", D, True),
    T.StructField("latitude", D, True),
    T.StructField("url", S, True),
    T.StructField("field_codes", T.ArrayType(S, True), True),
    T.StructField("field_name", S, True),
])

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

TABLE_SCHEMAS = {
    "agreements": AGREEMENTS,
    "import_batches": IMPORT_BATCHES,
    "institutions": INSTITUTIONS,
    "places": PLACES,
    "field_labels": FIELD_LABELS,
    "org_units": ORG_UNITS,
    "key_lines": KEY_LINES,
    "partner_catalog": CATALOG_TEXT,
}
