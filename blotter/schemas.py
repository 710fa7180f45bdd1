"""Column names, types and domain constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 raw columns of the incident export, in export order, with their types.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("dr_no", T.LongType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.IntegerType()),
    ("area", T.IntegerType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.IntegerType()),
    ("part_1_2", T.IntegerType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.IntegerType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.IntegerType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Header names of the original CSV export, in the same order as RAW_COLUMNS.
EXPORT_HEADERS = [
    "DR_NO", "Date Rptd", "DATE OCC", "TIME OCC", "AREA", "AREA NAME",
    "Rpt Dist No", "Part 1-2", "Crm Cd", "Crm Cd Desc", "Mocodes", "Vict Age",
    "Vict Sex", "Vict Descent", "Premis Cd", "Premis Desc", "Weapon Used Cd",
    "Weapon Desc", "Status", "Status Desc", "Crm Cd 1", "Crm Cd 2", "Crm Cd 3",
    "Crm Cd 4", "LOCATION", "Cross Street", "LAT", "LON",
]

# Delivery feed: the raw columns plus the delivery day, line and arrival time.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_date", T.DateType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType(), True),
        T.StructField("pattern", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
    ]
)

# Columns dropped by cleaning.
DROPPED_RAW = ["mocodes", "crm_cd_2", "crm_cd_3", "crm_cd_4", "cross_street"]

# Raw columns a clean row must have.
REQUIRED_RAW = ["premis_cd", "premis_desc", "status", "crm_cd_1"]

# Raw name -> clean name, in clean column order.
CLEAN_RENAMES: list[tuple[str, str]] = [
    ("dr_no", "case_number"),
    ("date_rptd", "date_reported"),
    ("date_occ", "date_occurred"),
    ("time_occ", "time_occurred"),
    ("area", "area_id"),
    ("area_name", "area_name"),
    ("rpt_dist_no", "report_district_number"),
    ("part_1_2", "crime_severity"),
    ("crm_cd", "crime_code"),
    ("crm_cd_desc", "crime_code_description"),
    ("vict_age", "victim_age"),
    ("vict_sex", "victim_sex"),
    ("vict_descent", "victim_descent"),
    ("premis_cd", "premise_code"),
    ("premis_desc", "premise_description"),
    ("weapon_used_cd", "weapon_code"),
    ("weapon_desc", "weapon_description"),
    ("status", "status"),
    ("status_desc", "status_description"),
    ("crm_cd_1", "crime_code_alt"),
    ("location", "location"),
    ("lat", "latitude"),
    ("lon", "longitude"),
]
CLEAN_COLUMNS = [c for _, c in CLEAN_RENAMES]

# Text layout of report and occurrence dates, padded or not.
REPORT_DATE_FORMAT = "M/d/yyyy h:mm:ss a"

# Victim sexes kept by cleaning.
ALLOWED_SEXES = ["M", "F"]

# Weapon defaults when none was recorded.
NO_WEAPON_CODE = 0
NO_WEAPON_DESCRIPTION = "No weapon used"

# Tokens read as missing values in text exports.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>"]

VICTIM_KEYS = ["victim_age", "victim_sex", "victim_descent"]
LOCATION_KEYS = ["location", "latitude", "longitude"]

# The staged fact table: 14 columns.
FACT_COLUMNS = [
    "case_number", "date_reported", "date_occurred", "time_occurred", "area_id",
    "report_district_number", "crime_severity", "crime_code", "victim_id",
    "premise_code", "weapon_code", "status", "crime_code_alt", "location_id",
]

# The five code-to-label lookups: table name, code column, label column.
LOOKUPS: list[tuple[str, str, str]] = [
    ("crime_code", "crime_code", "crime_code_description"),
    ("premise", "premise_code", "premise_description"),
    ("weapon", "weapon_code", "weapon_description"),
    ("status", "status", "status_description"),
    ("area", "area_id", "area_name"),
]

# Fact foreign keys checked on load: fact column, parent table, parent key.
FACT_FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("victim_id", "victim", "victim_id"),
    ("location_id", "location", "location_id"),
    ("crime_code", "crime_code", "crime_code"),
    ("premise_code", "premise", "premise_code"),
    ("weapon_code", "weapon", "weapon_code"),
    ("status", "status", "status"),
]

# Primary key of each star table.
PRIMARY_KEYS = {
    "crime": "case_number",
    "victim": "victim_id",
    "location": "location_id",
    "crime_code": "crime_code",
    "premise": "premise_code",
    "weapon": "weapon_code",
    "status": "status",
    "area": "area_id",
}

STAR_TABLES = ["crime", "victim", "location", "crime_code", "premise", "weapon", "status", "area"]

# Declared text lengths of the relational store (table, column, max chars).
TEXT_LIMITS: list[tuple[str, str, int]] = [
    ("victim", "victim_sex", 10),
    ("victim", "victim_descent", 50),
    ("location", "location", 255),
    ("crime", "status", 50),
    ("status", "status", 50),
    ("area", "area_name", 255),
    ("crime_code", "crime_code_description", 255),
    ("premise", "premise_description", 255),
    ("weapon", "weapon_description", 255),
    ("status", "status_description", 255),
]

# Wide analysis table: the fact, then the non-key dimension columns.
WIDE_COLUMNS = FACT_COLUMNS + [
    "victim_age", "victim_sex", "victim_descent", "location", "latitude",
    "longitude", "area_name", "crime_code_description", "premise_description",
    "status_description", "weapon_description",
]

# Relational types of the star tables, used when creating typed tables.
STAR_DDL = {
    "victim": [("victim_id", "BIGINT"), ("victim_age", "INT"), ("victim_sex", "VARCHAR(10)"),
               ("victim_descent", "VARCHAR(50)")],
    "location": [("location_id", "BIGINT"), ("location", "VARCHAR(255)"),
                 ("latitude", "DOUBLE"), ("longitude", "DOUBLE")],
    "area": [("area_id", "INT"), ("area_name", "VARCHAR(255)")],
    "crime_code": [("crime_code", "INT"), ("crime_code_description", "VARCHAR(255)")],
    "premise": [("premise_code", "INT"), ("premise_description", "VARCHAR(255)")],
    "weapon": [("weapon_code", "INT"), ("weapon_description", "VARCHAR(255)")],
    "status": [("status", "VARCHAR(50)"), ("status_description", "VARCHAR(255)")],
    "crime": [("case_number", "BIGINT"), ("date_reported", "DATE"), ("date_occurred", "DATE"),
              ("time_occurred", "VARCHAR(8)"), ("area_id", "INT"),
              ("report_district_number", "INT"), ("crime_severity", "INT"),
              ("crime_code", "INT"), ("victim_id", "BIGINT"), ("premise_code", "INT"),
              ("weapon_code", "INT"), ("status", "VARCHAR(50)"), ("crime_code_alt", "INT"),
              ("location_id", "BIGINT")],
}


# Spark types of the relational column types above.
_SPARK_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(),
                "DATE": T.DateType()}


def star_schema(table: str) -> T.StructType:
    """Spark schema of one star table, column for column as declared in ``STAR_DDL``."""
    return T.StructType([
        T.StructField(name, _SPARK_TYPES.get(sql, T.StringType()), True)
        for name, sql in STAR_DDL[table]])
