"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one query over the input tables, registered as views under
their own names (``crime_reports``, ``report_feed``, ``offence_rules``).  The
tests run them in DuckDB and compare with the Spark jobs.  They are written
for clarity, not speed, and only cover jobs whose result does not depend on
the input's row order.
"""

from __future__ import annotations

from blotter.schemas import RAW_FIELDS

DATE_TEXT = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M"


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{DATE_TEXT}') "
            f"THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p')::DATE END")


# The clean extract, the staged fact with natural columns, the lookups and the wide table.
WIDE_CTE = f"""
WITH valid AS (
  SELECT *, {_date('date_rptd')} AS d_rptd, {_date('date_occ')} AS d_occ
  FROM crime_reports
  WHERE premis_cd IS NOT NULL AND premis_desc IS NOT NULL AND status IS NOT NULL AND crm_cd_1 IS NOT NULL
),
kept AS (SELECT * FROM valid WHERE d_rptd IS NOT NULL AND d_occ IS NOT NULL),
age_counts AS (
  SELECT crm_cd, vict_age, count(*) AS n FROM kept
  WHERE vict_age > 0 AND crm_cd IS NOT NULL GROUP BY crm_cd, vict_age
),
modes AS (
  SELECT crm_cd, vict_age AS mode_age FROM (
    SELECT *, row_number() OVER (PARTITION BY crm_cd ORDER BY n DESC, vict_age) AS rn FROM age_counts)
  WHERE rn = 1
),
clean AS (
  SELECT k.dr_no AS case_number, k.d_rptd AS date_reported, k.d_occ AS date_occurred,
    CASE WHEN k.time_occ BETWEEN 0 AND 2359 AND k.time_occ % 100 < 60
      THEN lpad(CAST(k.time_occ // 100 AS VARCHAR), 2, '0') || ':' || lpad(CAST(k.time_occ % 100 AS VARCHAR), 2, '0') || ':00'
    END AS time_occurred,
    k.area AS area_id, k.area_name, k.rpt_dist_no AS report_district_number, k.part_1_2 AS crime_severity,
    k.crm_cd AS crime_code, k.crm_cd_desc AS crime_code_description,
    CAST(coalesce(CASE WHEN k.vict_age > 0 THEN k.vict_age END, m.mode_age) AS INTEGER) AS victim_age,
    CASE WHEN k.vict_sex IN ('M', 'F') THEN k.vict_sex END AS victim_sex,
    CASE WHEN NOT regexp_matches(k.vict_descent, '[^A-Za-z]') THEN k.vict_descent END AS victim_descent,
    k.premis_cd AS premise_code, k.premis_desc AS premise_description,
    CAST(coalesce(k.weapon_used_cd, 0) AS INTEGER) AS weapon_code,
    coalesce(k.weapon_desc, 'No weapon used') AS weapon_description,
    k.status, k.status_desc AS status_description, k.crm_cd_1 AS crime_code_alt,
    k.location, k.lat AS latitude, k.lon AS longitude
  FROM kept k LEFT JOIN modes m ON k.crm_cd = m.crm_cd
),
fact AS (
  SELECT DISTINCT case_number, date_reported, date_occurred, time_occurred, area_id,
    report_district_number, crime_severity, crime_code, premise_code, weapon_code, status,
    crime_code_alt, victim_age, victim_sex, victim_descent, location, latitude, longitude
  FROM clean
),
lk_area AS (SELECT DISTINCT area_id AS k, area_name FROM clean),
lk_crime AS (SELECT DISTINCT crime_code AS k, crime_code_description FROM clean),
lk_premise AS (SELECT DISTINCT premise_code AS k, premise_description FROM clean),
lk_status AS (SELECT DISTINCT status AS k, status_description FROM clean),
lk_weapon AS (SELECT DISTINCT weapon_code AS k, weapon_description FROM clean),
wide AS (
  SELECT f.*, a.area_name, c.crime_code_description, p.premise_description,
    s.status_description, w.weapon_description,
    CASE WHEN regexp_full_match(f.time_occurred, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN CAST(substr(f.time_occurred, 1, 2) AS INTEGER) END AS hour,
    CAST(date_diff('day', f.date_occurred, f.date_reported) AS INTEGER) AS delay
  FROM fact f
  LEFT JOIN lk_area a ON f.area_id = a.k
  LEFT JOIN lk_crime c ON f.crime_code = c.k
  LEFT JOIN lk_premise p ON f.premise_code = p.k
  LEFT JOIN lk_status s ON f.status = s.k
  LEFT JOIN lk_weapon w ON f.weapon_code = w.k
),
rules AS (
  SELECT pattern, min(rule_order) AS pos, arg_max(label, rule_order) AS label
  FROM offence_rules GROUP BY pattern
),
cats AS (
  SELECT d.description, coalesce(arg_min(r.label, r.pos), 'Other') AS category
  FROM (SELECT DISTINCT crime_code_description AS description FROM wide
        WHERE crime_code_description IS NOT NULL) d
  LEFT JOIN rules r ON regexp_matches(d.description, '(?i)' || r.pattern)
  GROUP BY d.description
),
wide_cat AS (
  SELECT w.*, coalesce(c.category, 'Other') AS category
  FROM wide w LEFT JOIN cats c ON w.crime_code_description = c.description
)
"""

CLEAN_INCIDENTS_SQL = WIDE_CTE + """
SELECT * FROM clean
"""

QUARANTINE_BAD_REPORTS_SQL = WIDE_CTE + """
SELECT r.dr_no,
  CASE WHEN r.premis_cd IS NULL OR r.premis_desc IS NULL OR r.status IS NULL OR r.crm_cd_1 IS NULL
       THEN 'missing_required' ELSE 'bad_date' END AS reason,
  r.date_rptd, r.date_occ, r.premis_cd, r.status, r.crm_cd_1
FROM (SELECT *, """ + _date("date_rptd") + """ AS d1, """ + _date("date_occ") + """ AS d2 FROM crime_reports) r
WHERE r.premis_cd IS NULL OR r.premis_desc IS NULL OR r.status IS NULL OR r.crm_cd_1 IS NULL
   OR r.d1 IS NULL OR r.d2 IS NULL
"""

AREA_COUNTS_SQL = WIDE_CTE + """
SELECT area_name, count(*) AS incident_count FROM wide WHERE area_name IS NOT NULL
GROUP BY area_name ORDER BY incident_count DESC, area_name
"""

TYPE_COUNTS = """,
tc AS (SELECT crime_code_description, count(*) AS incident_count FROM wide
       WHERE crime_code_description IS NOT NULL GROUP BY 1)
"""

FREQUENT_TYPES_SQL = WIDE_CTE + TYPE_COUNTS + """
SELECT * FROM tc WHERE incident_count > 1000
ORDER BY incident_count DESC, crime_code_description LIMIT 10
"""

INFREQUENT_TYPES_SQL = WIDE_CTE + TYPE_COUNTS + """
SELECT * FROM tc WHERE incident_count <= 1000
ORDER BY incident_count DESC, crime_code_description LIMIT 10
"""

TOP_TYPES_BY_TOP_AREAS_SQL = WIDE_CTE + """,
base AS (
  SELECT area_name, crime_code_description AS t, count(*) AS n FROM wide
  WHERE crime_code_description IS NOT NULL AND area_name IS NOT NULL GROUP BY 1, 2
),
tt AS (SELECT t FROM base GROUP BY t ORDER BY sum(n) DESC, t LIMIT 5),
ta AS (SELECT area_name FROM base WHERE t IN (SELECT t FROM tt)
       GROUP BY area_name ORDER BY sum(n) DESC, area_name LIMIT 10)
SELECT area_name, t AS crime_code_description, n AS incident_count FROM base
WHERE t IN (SELECT t FROM tt) AND area_name IN (SELECT area_name FROM ta)
"""

COMMON_TYPE_HOTSPOTS_SQL = WIDE_CTE + """
SELECT crime_code_description, area_name, count(*) AS incident_count FROM wide
WHERE area_name IS NOT NULL AND (starts_with(crime_code_description, 'AUTO THEFT - VEHICLE')
   OR starts_with(crime_code_description, 'BURGLARY FROM AUTO')
   OR starts_with(crime_code_description, 'SIMPLE ASSAULT - BATTERY'))
GROUP BY 1, 2 ORDER BY incident_count DESC, crime_code_description, area_name LIMIT 20
"""

HOUR_BY_TYPE_SQL = WIDE_CTE + """,
tt AS (SELECT crime_code_description FROM wide WHERE crime_code_description IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
cells AS (SELECT hour, crime_code_description, count(*) AS n FROM wide
          WHERE crime_code_description IN (SELECT crime_code_description FROM tt) AND hour IS NOT NULL
          GROUP BY 1, 2)
SELECT h.hour, t.crime_code_description, CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count
FROM (SELECT DISTINCT hour FROM cells) h
CROSS JOIN (SELECT DISTINCT crime_code_description FROM cells) t
LEFT JOIN cells c ON c.hour = h.hour AND c.crime_code_description = t.crime_code_description
"""

HOUR_BY_CATEGORY_SQL = WIDE_CTE + """,
cells AS (SELECT hour, category, count(*) AS n FROM wide_cat WHERE hour IS NOT NULL GROUP BY 1, 2)
SELECT h.hour, t.category, CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count
FROM (SELECT DISTINCT hour FROM cells) h CROSS JOIN (SELECT DISTINCT category FROM cells) t
LEFT JOIN cells c ON c.hour = h.hour AND c.category = t.category
"""

MEAN_AGE_BY_TYPE_SEX_SQL = WIDE_CTE + """
SELECT crime_code_description, victim_sex, avg(victim_age) AS mean_age FROM wide
WHERE crime_code_description IS NOT NULL AND victim_sex IS NOT NULL
GROUP BY 1, 2 HAVING avg(victim_age) IS NOT NULL
"""

SEX_BY_TOP_TYPES_SQL = WIDE_CTE + """,
tt AS (SELECT crime_code_description FROM wide WHERE crime_code_description IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
SELECT crime_code_description, victim_sex, count(*) AS incident_count FROM wide
WHERE crime_code_description IN (SELECT crime_code_description FROM tt)
  AND victim_age IS NOT NULL AND victim_sex IS NOT NULL
GROUP BY 1, 2
"""

UNARMED_BY_YEAR_SQL = WIDE_CTE + """
SELECT CAST(year(date_occurred) AS INTEGER) AS year, 'No weapon used' AS weapon_description,
  count(*) AS incident_count
FROM wide WHERE weapon_description = 'No weapon used' AND date_occurred IS NOT NULL GROUP BY 1
"""

WEAPON_CATALOG_SQL = WIDE_CTE + """
SELECT DISTINCT weapon_code, weapon_description FROM wide
WHERE date_occurred IS NOT NULL AND weapon_code IS NOT NULL AND weapon_description IS NOT NULL
ORDER BY CAST(weapon_code AS VARCHAR), weapon_description
"""

TOP_WEAPONS_PER_YEAR_SQL = WIDE_CTE + """
SELECT year, CAST(rank AS INTEGER) AS rank, weapon_code, weapon_description, incident_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY incident_count DESC, weapon_code,
                                weapon_description) AS rank
  FROM (SELECT CAST(year(date_occurred) AS INTEGER) AS year, weapon_code, weapon_description,
               count(*) AS incident_count FROM wide
        WHERE weapon_description <> 'No weapon used' AND date_occurred IS NOT NULL
          AND weapon_code IS NOT NULL AND weapon_description IS NOT NULL
        GROUP BY 1, 2, 3))
WHERE rank <= 10
"""


def _trends_sql(group: str, source: str) -> str:
    return WIDE_CTE + f""",
rows_ AS (SELECT * FROM {source} WHERE {group} IS NOT NULL AND weapon_description IS NOT NULL
          AND date_occurred IS NOT NULL),
tw AS (SELECT weapon_description FROM rows_ GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5),
tg AS (SELECT {group} FROM rows_ GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
SELECT CAST(year(date_occurred) AS INTEGER) AS year, weapon_description, {group},
  count(*) AS incident_count
FROM rows_ WHERE weapon_description IN (SELECT weapon_description FROM tw)
  AND {group} IN (SELECT {group} FROM tg)
GROUP BY 1, 2, 3
"""


WEAPON_TYPE_TRENDS_SQL = _trends_sql("crime_code_description", "wide")
WEAPON_CATEGORY_TRENDS_SQL = _trends_sql("category", "wide_cat")

TOP_WEAPONS_BY_YEAR_PIVOT_SQL = WIDE_CTE + """,
rows_ AS (SELECT * FROM wide WHERE weapon_code IS NOT NULL AND weapon_description IS NOT NULL
          AND date_occurred IS NOT NULL),
tw AS (SELECT weapon_code FROM rows_ GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3),
cells AS (SELECT CAST(year(date_occurred) AS INTEGER) AS year, weapon_description, count(*) AS n
          FROM rows_ WHERE weapon_code IN (SELECT weapon_code FROM tw) GROUP BY 1, 2)
SELECT y.year, d.weapon_description, CAST(coalesce(c.n, 0) AS BIGINT) AS incident_count
FROM (SELECT DISTINCT year FROM cells) y CROSS JOIN (SELECT DISTINCT weapon_description FROM cells) d
LEFT JOIN cells c ON c.year = y.year AND c.weapon_description = d.weapon_description
"""

DELAY_BAND_LEADERS_SQL = WIDE_CTE + """
SELECT band, CAST(rank AS INTEGER) AS rank, crime_code_description, mean_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY band ORDER BY mean_delay DESC, crime_code_description) AS rank
  FROM (SELECT CASE WHEN delay <= 1 THEN 1 WHEN delay <= 7 THEN 2 WHEN delay <= 30 THEN 3
                    WHEN delay <= 90 THEN 4 ELSE 5 END AS band,
               crime_code_description, avg(delay) AS mean_delay
        FROM wide WHERE delay IS NOT NULL AND crime_code_description IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

DELAY_BY_YEAR_MONTH_SQL = WIDE_CTE + """,
cells AS (SELECT CAST(year(date_occurred) AS INTEGER) AS year, CAST(month(date_occurred) AS INTEGER) AS month,
                 avg(delay) AS mean_delay FROM wide WHERE delay IS NOT NULL GROUP BY 1, 2)
SELECT y.year, m.month, c.mean_delay
FROM (SELECT DISTINCT year FROM cells) y CROSS JOIN (SELECT DISTINCT month FROM cells) m
LEFT JOIN cells c ON c.year = y.year AND c.month = m.month
"""

DELAY_SUMMARY_SQL = WIDE_CTE + """
SELECT count(delay) AS n, avg(delay) AS mean, stddev_samp(delay) AS std,
  CAST(min(delay) AS DOUBLE) AS min, quantile_cont(delay, 0.25) AS q25, quantile_cont(delay, 0.5) AS q50,
  quantile_cont(delay, 0.75) AS q75, CAST(max(delay) AS DOUBLE) AS max
FROM wide WHERE delay IS NOT NULL
"""

DELAY_DISTRIBUTION_SQL = WIDE_CTE + """,
d AS (SELECT CAST(delay AS DOUBLE) AS x FROM wide WHERE delay IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, 150 AS bins FROM d),
g AS (SELECT d.x, r.lo, r.hi, r.bins, (r.hi - r.lo) / r.bins AS w,
             least(floor((d.x - r.lo) * r.bins / (r.hi - r.lo)), r.bins - 1) AS g0 FROM d, r),
g1 AS (SELECT *, CASE WHEN x < lo + g0 * w THEN g0 - 1 ELSE g0 END AS g1 FROM g),
g2 AS (SELECT *, CASE WHEN x >= lo + (g1 + 1) * w AND g1 <> bins - 1 THEN g1 + 1 ELSE g1 END + 1 AS bin FROM g1),
counts AS (SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n FROM g2 GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, r.lo + (b.bin - 1) * (r.hi - r.lo) / r.bins AS bin_lo,
  CASE WHEN b.bin = r.bins THEN r.hi ELSE r.lo + b.bin * (r.hi - r.lo) / r.bins END AS bin_hi,
  CAST(coalesce(c.n, 0) AS BIGINT) AS value_count
FROM r CROSS JOIN range(1, 151) b(bin) LEFT JOIN counts c ON c.bin = b.bin
"""

DELAY_DENSITY_SQL = WIDE_CTE + """,
d AS (SELECT CAST(delay AS DOUBLE) AS x FROM wide WHERE delay IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM d),
grid AS (SELECT p.point, s.lo + (p.point - 1) * (s.hi - s.lo) / 199 AS gx, s.h, s.n
         FROM s CROSS JOIN range(1, 201) p(point) WHERE s.n >= 2 AND s.hi > s.lo AND s.h > 0)
SELECT CAST(grid.point AS INTEGER) AS point, grid.gx AS x,
  sum(exp(-((grid.gx - d.x) / grid.h) * ((grid.gx - d.x) / grid.h) / 2)) / (any_value(grid.n) * any_value(grid.h) * sqrt(2 * pi())) AS density
FROM grid CROSS JOIN d GROUP BY grid.point, grid.gx
"""

AGE_BOX_BY_CATEGORY_SEX_SQL = WIDE_CTE + """,
tc AS (SELECT category FROM wide_cat GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
rows_ AS (SELECT category, victim_sex, CAST(victim_age AS DOUBLE) AS a FROM wide_cat
          WHERE category IN (SELECT category FROM tc) AND victim_age IS NOT NULL AND victim_sex IS NOT NULL),
q AS (SELECT category, victim_sex, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS median,
             quantile_cont(a, 0.75) AS q3, count(*) AS n FROM rows_ GROUP BY 1, 2)
SELECT q.category, q.victim_sex, q.q1, q.median, q.q3,
  least(min(CASE WHEN r.a >= q.q1 - 1.5 * (q.q3 - q.q1) THEN r.a END), q.q1) AS whisker_lo,
  greatest(max(CASE WHEN r.a <= q.q3 + 1.5 * (q.q3 - q.q1) THEN r.a END), q.q3) AS whisker_hi,
  CAST(sum(CASE WHEN r.a < q.q1 - 1.5 * (q.q3 - q.q1) OR r.a > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END) AS BIGINT) AS outlier_count,
  q.n
FROM q JOIN rows_ r ON r.category = q.category AND r.victim_sex = q.victim_sex
GROUP BY q.category, q.victim_sex, q.q1, q.median, q.q3, q.n
"""

TOP_CATEGORIES_BY_TOP_AREAS_SQL = WIDE_CTE + """,
rows_ AS (SELECT * FROM wide_cat WHERE area_name IS NOT NULL),
ta AS (SELECT area_name FROM rows_ GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
tc AS (SELECT category FROM rows_ GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
SELECT area_name, category, count(*) AS incident_count FROM rows_
WHERE area_name IN (SELECT area_name FROM ta) AND category IN (SELECT category FROM tc)
GROUP BY 1, 2
"""

CATEGORY_COUNTS_SQL = WIDE_CTE + """
SELECT category, count(*) AS incident_count FROM wide_cat GROUP BY 1
ORDER BY incident_count DESC, category
"""

CLASSIFY_OFFENCES_SQL = """
WITH rules AS (
  SELECT pattern, min(rule_order) AS pos, arg_max(label, rule_order) AS label
  FROM offence_rules GROUP BY pattern
),
d AS (SELECT DISTINCT crm_cd_desc AS description FROM crime_reports WHERE crm_cd_desc IS NOT NULL)
SELECT d.description, coalesce(arg_min(r.label, r.pos), 'Other') AS category
FROM d LEFT JOIN rules r ON regexp_matches(d.description, '(?i)' || r.pattern)
GROUP BY d.description
"""

MONTHLY_COUNTS_BY_AREA_SQL = WIDE_CTE + """
SELECT CAST(year(date_occurred) AS INTEGER) AS year, CAST(month(date_occurred) AS INTEGER) AS month,
  area_name, count(*) AS incident_count
FROM wide WHERE area_name IS NOT NULL AND date_occurred IS NOT NULL GROUP BY 1, 2, 3
"""

RAW_COLUMN_LIST = ", ".join(name for name, _ in RAW_FIELDS)

DUPLICATE_CASE_CONFLICTS_SQL = f"""
WITH v AS (SELECT {RAW_COLUMN_LIST}, count(*) AS n FROM crime_reports GROUP BY ALL)
SELECT dr_no, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count,
  CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats
FROM v GROUP BY dr_no HAVING sum(n) > 1
"""


def _label_part(name: str, code: str, label: str) -> str:
    return f"""
SELECT '{name}' AS dimension, CAST({code} AS VARCHAR) AS code,
  list_sort(list(DISTINCT {label})) AS labels, count(*) AS row_count
FROM crime_reports WHERE {code} IS NOT NULL AND {label} IS NOT NULL
GROUP BY {code} HAVING count(DISTINCT {label}) >= 2"""


LABEL_CONFLICTS_SQL = " UNION ALL ".join([
    _label_part("crime_code", "crm_cd", "crm_cd_desc"),
    _label_part("premise", "premis_cd", "premis_desc"),
    _label_part("weapon", "weapon_used_cd", "weapon_desc"),
    _label_part("status", "status", "status_desc"),
    _label_part("area", "area", "area_name"),
])

LOCATION_COORDINATE_CONFLICTS_SQL = """
SELECT location,
  count(DISTINCT CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN (lat, lon) END) AS coordinate_count,
  count(*) AS row_count,
  CAST(sum(CASE WHEN lat = 0 AND lon = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_rows
FROM crime_reports WHERE location IS NOT NULL GROUP BY location
HAVING count(DISTINCT CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN (lat, lon) END) >= 2
"""


def _profile_part(pos: int, name: str, is_text: bool) -> str:
    length = (f"CAST(min(length({name})) AS INTEGER), CAST(max(length({name})) AS INTEGER)" if is_text
              else "CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)")
    return (f"SELECT '{name}' AS column_name, {pos} AS column_position, count(*) AS row_count, "
            f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count, "
            f"{length} FROM crime_reports")


RAW_COLUMN_PROFILE_SQL = "SELECT column_name, column_position, row_count, null_count, distinct_count, " \
    "min_length, max_length FROM (" + " UNION ALL ".join(
        _profile_part(i, name, dtype.simpleString() == "string")
        for i, (name, dtype) in enumerate(RAW_FIELDS, start=1)) + \
    ") t(column_name, column_position, row_count, null_count, distinct_count, min_length, max_length)"

VALIDATION_SUMMARY_SQL = """
WITH r AS (
  SELECT *, """ + _date("date_rptd") + """ AS d1, """ + _date("date_occ") + """ AS d2,
    count(*) OVER (PARTITION BY dr_no) AS copies
  FROM crime_reports
),
flags AS (
  SELECT dr_no,
    coalesce(premis_cd IS NULL OR premis_desc IS NULL OR status IS NULL OR crm_cd_1 IS NULL, false) AS missing_required,
    coalesce((date_rptd IS NOT NULL AND d1 IS NULL) OR (date_occ IS NOT NULL AND d2 IS NULL), false) AS bad_date,
    coalesce(time_occ IS NOT NULL AND NOT (time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60), false) AS impossible_time,
    coalesce(vict_age <= 0, false) AS nonpositive_age,
    coalesce(vict_sex IS NOT NULL AND vict_sex NOT IN ('M', 'F'), false) AS invalid_sex,
    coalesce(regexp_matches(vict_descent, '[^A-Za-z]'), false) AS invalid_descent,
    coalesce(weapon_used_cd IS NOT NULL AND weapon_desc IS NULL, false) AS weapon_without_description,
    coalesce(lat = 0 AND lon = 0, false) AS zero_coordinates,
    coalesce(d1 < d2, false) AS reported_before_occurred,
    copies > 1 AS repeated_case_number
  FROM r
)
SELECT rule, violations, example_dr_no FROM (
""" + "\n UNION ALL ".join(
    f"SELECT '{rule}' AS rule, CAST(sum(CASE WHEN {rule} THEN 1 ELSE 0 END) AS BIGINT) AS violations, "
    f"min(CASE WHEN {rule} THEN dr_no END) AS example_dr_no FROM flags"
    for rule in ["missing_required", "bad_date", "impossible_time", "nonpositive_age", "invalid_sex",
                 "invalid_descent", "weapon_without_description", "zero_coordinates",
                 "reported_before_occurred", "repeated_case_number"]) + """
)
"""

FEED_DAY_SUMMARY_SQL = f"""
WITH f AS (
  SELECT *,
    row_number() OVER (PARTITION BY {RAW_COLUMN_LIST} ORDER BY feed_date, line_no) AS copy_no,
    min((feed_date, line_no)) OVER (PARTITION BY dr_no) AS first_pos,
    dr_no IN (SELECT dr_no FROM crime_reports) AS in_extract
  FROM report_feed
)
SELECT feed_date, count(*) AS lines,
  CAST(sum(CASE WHEN NOT in_extract AND (feed_date, line_no) = first_pos THEN 1 ELSE 0 END) AS BIGINT) AS new_cases,
  CAST(sum(CASE WHEN copy_no > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_lines,
  CAST(sum(CASE WHEN copy_no = 1 AND (in_extract OR (feed_date, line_no) > first_pos) THEN 1 ELSE 0 END) AS BIGINT) AS amendment_lines
FROM f GROUP BY feed_date
"""

STREAM_QUARANTINE_FEED_SQL = """
SELECT feed_date, line_no, dr_no,
  CASE WHEN premis_cd IS NULL OR premis_desc IS NULL OR status IS NULL OR crm_cd_1 IS NULL
       THEN 'missing_required' ELSE 'bad_date' END AS reason
FROM (SELECT *, """ + _date("date_rptd") + """ AS d1, """ + _date("date_occ") + """ AS d2 FROM report_feed)
WHERE premis_cd IS NULL OR premis_desc IS NULL OR status IS NULL OR crm_cd_1 IS NULL
   OR d1 IS NULL OR d2 IS NULL
"""

STREAM_LATE_REPORTS_SQL = """
SELECT feed_date, line_no, dr_no, d AS date_occurred,
  CAST(date_diff('day', d, feed_date) AS INTEGER) AS lag_days, date_diff('day', d, feed_date) > 30 AS late
FROM (SELECT *, """ + _date("date_occ") + """ AS d FROM report_feed) WHERE d IS NOT NULL
"""

STREAM_DAILY_AREA_COUNTS_SQL = """
SELECT CAST(received_at AS DATE) AS arrival_day, area, count(*) AS lines, count(DISTINCT dr_no) AS cases
FROM report_feed GROUP BY 1, 2
"""

STREAM_FEED_INGEST_SQL = f"""
SELECT {RAW_COLUMN_LIST}, feed_date, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY feed_date, line_no) AS rn FROM report_feed
  WHERE dr_no NOT IN (SELECT dr_no FROM crime_reports))
WHERE rn = 1
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "clean_incidents": CLEAN_INCIDENTS_SQL,
    "quarantine_bad_reports": QUARANTINE_BAD_REPORTS_SQL,
    "area_counts": AREA_COUNTS_SQL,
    "frequent_types": FREQUENT_TYPES_SQL,
    "infrequent_types": INFREQUENT_TYPES_SQL,
    "top_types_by_top_areas": TOP_TYPES_BY_TOP_AREAS_SQL,
    "common_type_hotspots": COMMON_TYPE_HOTSPOTS_SQL,
    "hour_by_type": HOUR_BY_TYPE_SQL,
    "hour_by_category": HOUR_BY_CATEGORY_SQL,
    "mean_age_by_type_sex": MEAN_AGE_BY_TYPE_SEX_SQL,
    "sex_by_top_types": SEX_BY_TOP_TYPES_SQL,
    "unarmed_by_year": UNARMED_BY_YEAR_SQL,
    "weapon_catalog": WEAPON_CATALOG_SQL,
    "top_weapons_per_year": TOP_WEAPONS_PER_YEAR_SQL,
    "weapon_type_trends": WEAPON_TYPE_TRENDS_SQL,
    "weapon_category_trends": WEAPON_CATEGORY_TRENDS_SQL,
    "top_weapons_by_year_pivot": TOP_WEAPONS_BY_YEAR_PIVOT_SQL,
    "delay_band_leaders": DELAY_BAND_LEADERS_SQL,
    "delay_by_year_month": DELAY_BY_YEAR_MONTH_SQL,
    "delay_summary": DELAY_SUMMARY_SQL,
    "delay_distribution": DELAY_DISTRIBUTION_SQL,
    "delay_density": DELAY_DENSITY_SQL,
    "age_box_by_category_sex": AGE_BOX_BY_CATEGORY_SEX_SQL,
    "top_categories_by_top_areas": TOP_CATEGORIES_BY_TOP_AREAS_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "classify_offences": CLASSIFY_OFFENCES_SQL,
    "monthly_counts_by_area": MONTHLY_COUNTS_BY_AREA_SQL,
    "duplicate_case_conflicts": DUPLICATE_CASE_CONFLICTS_SQL,
    "label_conflicts": LABEL_CONFLICTS_SQL,
    "location_coordinate_conflicts": LOCATION_COORDINATE_CONFLICTS_SQL,
    "raw_column_profile": RAW_COLUMN_PROFILE_SQL,
    "validation_summary": VALIDATION_SUMMARY_SQL,
    "feed_day_summary": FEED_DAY_SUMMARY_SQL,
    "stream_quarantine_feed": STREAM_QUARANTINE_FEED_SQL,
    "stream_late_reports": STREAM_LATE_REPORTS_SQL,
    "stream_daily_area_counts": STREAM_DAILY_AREA_COUNTS_SQL,
    "stream_feed_ingest": STREAM_FEED_INGEST_SQL,
}
