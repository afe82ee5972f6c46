"""Values that the catalog's data conventions fix.

These are the literal markers, separators, patterns and display settings that the
catalog's workbooks and its map page use; results depend on them being exact.
"""

# Internal contract name of a cancelled contract (exact, upper case only).
CANCELLED = "STORNO"

# Department token that means "all departments of the faculty" (spaces removed).
ALL_DEPARTMENTS = "všechnykatedry"

# Separator of multi-valued text columns in the stored catalog and in contracts.
LIST_SEPARATOR = ", "

# Department names kept for the roster: contains one of these (case-sensitive).
DEPARTMENT_NAME_PATTERN = "[Kk]atedra"

# Unit type of department-like organisational units.
DEPARTMENT_UNIT_TYPE = "K"

# "Not elsewhere classified" suffixes of study-field labels (en dash, any case).
LABEL_SUFFIX_PATTERN = r"(?i)– obory [dj]\. n\."

# Scheme prefixed to registry websites that do not start with "http".
DEFAULT_SCHEME = "https://"

# Placeholder offered first among the choices of every facet.
NO_CHOICE = "---"

# Facets of the browse page: scalar columns and the one list column.
FACET_COLUMNS = ("faculty", "departments", "field_name", "country")

# Marker colour per faculty, and the colour of every other faculty.
FACULTY_COLORS = {"PřF": "pink"}
DEFAULT_COLOR = "pink"

# Map area of the browse page: latitude and longitude bounds, and its centre.
MAP_MIN_LAT, MAP_MAX_LAT = 33.0, 75.0
MAP_MIN_LON, MAP_MAX_LON = -31.0, 65.0
MAP_CENTER_LAT, MAP_CENTER_LON = 50.5, 14.25

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088

# Header names of the faculty contract workbooks, mapped to the contract columns.
CONTRACT_HEADERS = {
    "Erasmus kód": "code",
    "Název univerzity": "supplied_name",
    "Město": "city",
    "Stá": "country",
    "kodyIscedUvedeneUDomacichPodmSml": "field_codes",
    "Interní název smlouvy (Erasmus kód + katedry)": "fullname",
}

# Header names of the institution registry workbook.
REGISTRY_HEADERS = {
    "Erasms Code": "code",
    "Legal Name": "legal_name",
    "Website Url": "website_url",
    "Street": "street",
    "City": "city",
    "Country Cd": "country_cd",
}

# Header names of the study-field classification workbook.
FIELD_LABEL_HEADERS = {"Obor": "field_code", "Název": "label"}

# Header names of the catalog workbook.
CATALOG_HEADERS = {
    "ERASMUS CODE": "code",
    "Fakulta": "faculty",
    "Katedry": "departments",
    "Univerzita": "university",
    "Město": "city",
    "Stát": "country",
    "Longitude": "longitude",
    "Latitude": "latitude",
    "URL": "url",
    "Obor": "field_codes",
    "Obory": "field_name",
}

# Header of the key column of an erase list workbook.
KEY_LIST_HEADER = "ERASMUS CODE"

# Columns of the department list (";"-separated text with a header row).
DEPARTMENT_LIST_HEADERS = {"zkratka": "abbr", "nazev": "name"}

# Rows that a sheet of a workbook can hold.
MOST_ROWS = 1_048_576
