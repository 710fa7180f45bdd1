"""Publications of the staged tables: whole exports only, and what changed between them."""

from __future__ import annotations

import collections

import pytest

from blotter import jobs
from blotter.plans.published import PublishedTables
from blotter.schemas import STAR_TABLES
from blotter.session import work_path


def content(published: PublishedTables, name: str, folder: str) -> collections.Counter:
    """A table's rows with victims and places spelled out instead of their ids."""
    def rows(table: str) -> list[dict]:
        return [r.asDict() for r in published.table(table, folder).collect()]

    own = rows(name)
    if name == "crime":
        known = {t: {r.pop(f"{t}_id"): tuple(r.values()) for r in rows(t)} for t in ("victim", "location")}
        own = [r | {f"{t}_id": known[t][r[f"{t}_id"]] for t in known} for r in own]
    else:
        own = [{k: v for k, v in r.items() if k not in ("victim_id", "location_id")} for r in own]
    return collections.Counter(tuple(r.values()) for r in own)


def test_changes_and_a_stop(spark, sf001):
    root = work_path(spark, "published-test")
    got = {(str(r["export_date"]), r["table_name"]): r for r in jobs.publish_staged_tables(spark, sf001, root).collect()}
    published = PublishedTables(spark, root)
    versions = published.versions()
    assert len(got) == len(versions) * len(STAR_TABLES) and len(versions) == 3
    for name in STAR_TABLES:
        before: collections.Counter = collections.Counter()
        for version in versions:
            now, row = content(published, name, version["folder"]), got[version["label"], name]
            assert (row["row_count"], row["added"], row["removed"]) == (
                now.total(), (now - before).total(), (before - now).total())
            before = now
    with pytest.raises(AttributeError):  # The second table of this publication cannot be written.
        published.publish({"crime": published.table("victim"), "victim": None}, "broken")
    assert published.versions() == versions
    assert published.table("crime").columns[0] == "case_number"
