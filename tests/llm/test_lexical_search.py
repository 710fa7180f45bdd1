"""Ranked search equals scoring every document for every query."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from blotter.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, item_id string"


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(docs: list[tuple], queries: list[tuple], top: int) -> dict:
    """Every query's ranked (id, score) pairs, by the formula, without any index."""
    counts = [(i, collections.Counter(terms_of(t))) for i, t, *_ in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    wanted = collections.defaultdict(set)
    for item, text in queries:
        wanted[item] |= set(terms_of(text))
    out = {}
    for item, terms in wanted.items():
        scored = []
        for i, own in counts:
            m = 50 + 50 * own.total() * n // total if total else 50
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in terms)
            if score > 0:
                scored.append((-score, i))
        out[item] = [(i, -s) for s, i in sorted(scored, key=lambda p: (p[0], -1 if p[1] is None else p[1]))[:top]]
    return out


def answered(found) -> dict:
    out = collections.defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        out[r["item_id"]].append((r["doc_id"], r["score"]))
        assert r["rank"] == len(out[r["item_id"]])
    return out


@pytest.mark.parametrize("limits", [{}, {"RANGE": 7, "POSTINGS_AT_ONCE": 900, "SHORT_SHARE": 3, "TERMS_AT_ONCE": 20}])
def test_search_equals_plain_scores(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    rnd = random.Random(3)
    words = [f"{'Wé' if i % 7 else 'x'}{i}" for i in range(400)]
    share = [1 / (i + 1) for i in range(400)]
    texts = [rnd.choice(" .,\n").join(rnd.choices(words, share, k=rnd.randrange(1, 120))) for _ in range(300)]
    texts += [texts[5]] * 30 + ["", None, "...", "the end " * 9000, texts[8].upper()]
    docs = [(i, t, "s", None) for i, t in enumerate(texts)] + [(None, texts[2], None, None)]
    queries = [(i, " ".join(rnd.choices(words, share, k=12))) for i in range(25)]
    queries += [(90, None), (91, ""), (92, "absent"), (3, "W1 x0"), queries[4], (None, texts[5])]
    table = spark.createDataFrame(docs, SCHEMA).repartition(4)
    found = lexical_search.search(table, "doc_id", "text", spark.createDataFrame(queries, "id long, q string"), "id", "q", 10)
    assert answered(found) == {k: v for k, v in plain_search(docs, queries, 10).items() if v}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", None, None)], SCHEMA)
    queries = spark.createDataFrame([(1, "a")], "id long, q string")
    for table, asked in ((docs.limit(0), queries), (docs, queries.limit(0)), (docs, queries.selectExpr("id", "'' as q"))):
        found = lexical_search.search(table, "doc_id", "text", asked, "id", "q")
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
