"""Collocations equal a plain count of every phrase."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from blotter.llm import collocations

SCHEMA = "doc_id long, text string, lang string, shard string, phrase string"


def plain_phrases(docs: list[tuple], support: int, top: int) -> list[tuple]:
    """Every language's best phrases from full counts."""
    counts = collections.defaultdict(collections.Counter)
    sizes = collections.Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        sizes[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        longer = collections.Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        rows = []
        for p, a in candidates.items():
            if 100 * longer[p] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return out


@pytest.mark.parametrize("shards, top", [(3, 2000), (1, 5)])
def test_phrases_equal_plain_counts(spark, shards, top):
    rnd = random.Random(8)
    words = [f"{'É' if i % 5 else 'W'}{i}" for i in range(60)]
    share = [1 / (i + 1) for i in range(60)]
    docs = []
    for i in range(400):
        text = "".join(rnd.choices(words, share)[0] + rnd.choice([" ", " ", " ", "\t ", ". ", "\n"]) for _ in range(40))
        if i % 4 == 0:
            text += " once upon a time  there was"
        docs.append((i, text, ["en", "fr", None][i % 3], None, None))
    docs += [docs[0]] * 20 + [(900, None, "en", None, None), (901, "", None, None, None), (902, "...", "de", None, None)]
    docs += [(903, "again and  again " * 9000, "xx", None, None)]
    table = spark.createDataFrame(docs, SCHEMA).repartition(4)
    got = collocations.mine_phrases(table, "text", "lang", support=12, shards=shards, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_phrases(docs, 12, top)
    assert len(expected) > 10 and sorted(map(tuple, got.collect())) == sorted(expected)


def test_empty_table(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], SCHEMA), "text", "lang").count() == 0


def test_a_phrase_leaves_a_task_once(spark):
    """Texts of several slices in one task give each phrase one row, with all its occurrences."""
    texts = spark.createDataFrame([("again and " * 120_000, "en")] * 3, "text string, lang string").coalesce(1)
    every = np.full(1024, 2**64 - 1, np.uint64)
    rows = sorted(map(tuple, collocations.phrase_parts(texts, every, 2).collect()))
    assert rows == [("en", "", 0, 720_000), ("en", "again", 1, 360_000), ("en", "again and", 2, 360_000),
                    ("en", "and", 1, 360_000), ("en", "and again", 2, 359_997)]


def test_counts_of_many_phrases_travel_as_few_rows(spark):
    """A scan sends one row for a block of places, however many phrases it met; only the frequent word reaches the threshold."""
    text = " ".join(f"w{i}" for i in range(20_000)) + " often" * 40
    texts = spark.createDataFrame([(text, "en")], "text string, lang string").coalesce(1)
    nothing = spark.sparkContext.broadcast(np.zeros(1024, np.uint64))
    parts = collocations.scan_shard(collocations.coded_texts(texts), nothing, None, 30, 2)
    assert parts.count() == 1
    reached = collocations.add_counts(parts, 30).first()["reached"]
    assert np.unpackbits(np.frombuffer(reached, np.uint8)).sum() == 1
