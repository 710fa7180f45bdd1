"""A plain-Python model of cleaning, staging and loading, used to check the Spark jobs.

It reads the Parquet files in file order with pyarrow and applies the rules
row by row.  It is slow on purpose and only meant for the small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, OrderedDict

import pyarrow.parquet as pq

DATE_RE = re.compile(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M$")

RENAMES = [
    ("dr_no", "case_number"), ("date_rptd", "date_reported"), ("date_occ", "date_occurred"),
    ("time_occ", "time_occurred"), ("area", "area_id"), ("area_name", "area_name"),
    ("rpt_dist_no", "report_district_number"), ("part_1_2", "crime_severity"), ("crm_cd", "crime_code"),
    ("crm_cd_desc", "crime_code_description"), ("vict_age", "victim_age"), ("vict_sex", "victim_sex"),
    ("vict_descent", "victim_descent"), ("premis_cd", "premise_code"), ("premis_desc", "premise_description"),
    ("weapon_used_cd", "weapon_code"), ("weapon_desc", "weapon_description"), ("status", "status"),
    ("status_desc", "status_description"), ("crm_cd_1", "crime_code_alt"), ("location", "location"),
    ("lat", "latitude"), ("lon", "longitude"),
]
FACT = ["case_number", "date_reported", "date_occurred", "time_occurred", "area_id",
        "report_district_number", "crime_severity", "crime_code", "victim_id", "premise_code",
        "weapon_code", "status", "crime_code_alt", "location_id"]
LOOKUPS = [("crime_code", "crime_code", "crime_code_description"),
           ("premise", "premise_code", "premise_description"),
           ("weapon", "weapon_code", "weapon_description"),
           ("status", "status", "status_description"),
           ("area", "area_id", "area_name")]


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse_date(s):
    if s is None or not DATE_RE.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%m/%d/%Y %I:%M:%S %p").date()
    except ValueError:
        return None


def hhmm(t):
    if t is None or not (0 <= t <= 2359) or t % 100 >= 60:
        return None
    return f"{t // 100:02d}:{t % 100:02d}:00"


def clean(raw: list[dict]) -> list[dict]:
    kept = []
    for r in raw:
        if any(r[c] is None for c in ("premis_cd", "premis_desc", "status", "crm_cd_1")):
            continue
        d1, d2 = parse_date(r["date_rptd"]), parse_date(r["date_occ"])
        if d1 is None or d2 is None:
            continue
        row = {dst: r[src] for src, dst in RENAMES}
        row["date_reported"], row["date_occurred"] = d1, d2
        row["time_occurred"] = hhmm(r["time_occ"])
        a = r["vict_age"]
        row["victim_age"] = a if a is not None and a > 0 else None
        row["victim_sex"] = r["vict_sex"] if r["vict_sex"] in ("M", "F") else None
        d = r["vict_descent"]
        row["victim_descent"] = d if d is not None and not re.search("[^A-Za-z]", d) else None
        row["weapon_code"] = 0 if r["weapon_used_cd"] is None else r["weapon_used_cd"]
        row["weapon_description"] = "No weapon used" if r["weapon_desc"] is None else r["weapon_desc"]
        kept.append(row)
    votes: dict = {}
    for row in kept:
        if row["crime_code"] is not None and row["victim_age"] is not None:
            votes.setdefault(row["crime_code"], Counter())[row["victim_age"]] += 1
    modes = {code: min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for code, c in votes.items()}
    for row in kept:
        if row["victim_age"] is None and row["crime_code"] is not None:
            row["victim_age"] = modes.get(row["crime_code"])
    return kept


def first_ids(rows: list[dict], keys: list[str]) -> "OrderedDict[tuple, int]":
    ids: OrderedDict = OrderedDict()
    for r in rows:
        k = tuple(r[c] for c in keys)
        if k not in ids:
            ids[k] = len(ids) + 1
    return ids


class Star:
    def __init__(self, raw: list[dict]):
        self.clean = clean(raw)
        self.victims = first_ids(self.clean, ["victim_age", "victim_sex", "victim_descent"])
        self.locations = first_ids(self.clean, ["location", "latitude", "longitude"])
        self.lookups = {}
        for name, code, label in LOOKUPS:
            pairs: OrderedDict = OrderedDict()
            for i, r in enumerate(self.clean, start=1):
                pairs.setdefault((r[code], r[label]), i)
            self.lookups[name] = pairs
        facts: OrderedDict = OrderedDict()
        for r in self.clean:
            f = dict(r)
            f["victim_id"] = self.victims[(r["victim_age"], r["victim_sex"], r["victim_descent"])]
            f["location_id"] = self.locations[(r["location"], r["latitude"], r["longitude"])]
            facts.setdefault(tuple(f[c] for c in FACT), True)
        self.staged = list(facts)
        self.loaded_lookups = {}
        for name, _, _ in LOOKUPS:
            first: OrderedDict = OrderedDict()
            for (code, label) in self.lookups[name]:
                if code is not None and code not in first:
                    first[code] = label
            self.loaded_lookups[name] = first
        loaded: OrderedDict = OrderedDict()
        for f in self.staged:
            loaded.setdefault(f[0], f)
        self.loaded = list(loaded.values())

    def report_rows(self, name: str) -> list[tuple]:
        cc = self.loaded_lookups["crime_code"]
        loc_text = {i: k[0] for k, i in self.locations.items()}
        vic = {i: k for k, i in self.victims.items()}
        weapons = self.loaded_lookups["weapon"]
        idx = {c: i for i, c in enumerate(FACT)}
        out: Counter = Counter()
        for f in self.loaded:
            code = f[idx["crime_code"]]
            if name == "reporting_vs_occurrence_patterns":
                a, b = f[idx["date_reported"]], f[idx["date_occurred"]]
                if a is not None and b is not None and a != b:
                    out[(a, b)] += 1
                continue
            if code not in cc:
                continue
            desc = cc[code]
            if name == "most_common_crimes_by_area":
                out[(desc, loc_text[f[idx["location_id"]]])] += 1
            elif name == "time_of_day_vs_crime_types":
                out[(f[idx["time_occurred"]], desc)] += 1
            elif name == "victim_age_gender_variation":
                age, sex, _ = vic[f[idx["victim_id"]]]
                out[(desc, age, sex)] += 1
            elif name == "weapon_usage_trends":
                w = f[idx["weapon_code"]]
                if w in weapons:
                    d = f[idx["date_occurred"]]
                    out[(desc, weapons[w], d.year if d else None)] += 1
        return [k + (n,) for k, n in out.items()]
