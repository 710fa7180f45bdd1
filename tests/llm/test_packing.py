"""Packing into windows: whole texts, no padding, and fills as close as any choice of lengths allows."""

from __future__ import annotations

import collections
import itertools
import os
import random

import numpy as np
import pytest

from blotter.llm import packing

SCHEMA = "doc_id long, text string, start string, _text string"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_closest_fill_equals_trying_all():
    rnd = random.Random(5)
    for _ in range(200):
        counts = {rnd.randrange(1, 40): rnd.randrange(1, 4) for _ in range(4)}
        room = rnd.randrange(1, 90)
        every = [n for n, k in counts.items() for _ in range(k)]
        best = max(sum(own) for k in range(len(every) + 1) for own in itertools.combinations(every, k) if sum(own) <= room)
        used = packing.closest_fill(room, counts)
        assert sum(n * k for n, k in used.items()) == best
        assert all(k <= counts[n] for n, k in used.items())


@pytest.mark.parametrize("lengths", [[], [1], [64], [65], [63] * 40, [40] * 100, [3, 61, 64, 200, 1, 1, 7] * 9,
                                     [random.Random(2).randrange(1, 300) for _ in range(500)]])
def test_each_token_lies_in_one_piece(lengths):
    seen = collections.Counter()
    windows = list(packing.pack_lengths(lengths, 64))
    for window in windows:
        total = sum(length for _, _, length in window)
        assert total <= 64 and total & (total - 1) == 0
        for document, start, length in window:
            assert length > 0
            seen.update((document, at) for at in range(start, start + length))
    assert seen == collections.Counter((d, at) for d, n in enumerate(lengths) for at in range(n))
    assert sum(sum(p[2] for p in w) < 64 for w in windows) <= 6


def test_documents_in_sequences(spark, tokenizer):
    rnd = random.Random(9)
    texts = [" ".join(rnd.choices(["Wort", "don't", "naïve", "42", "<|endoftext|>", "\n\n", "x" * 50], k=rnd.randrange(1, 900)))
             for _ in range(50)] + ["", None, "long text " * 9000]
    rows = [(i, t, "s", None) for i, t in enumerate(texts)] + [(3, texts[3], "s", None), (None, texts[4], None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = packing.pack_documents(docs, "text", ["doc_id", "start"], packing.default_tokenizer()).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted(pieces[i], key=lambda r: r["_start"])
        copies = 2 if i == 3 else 1
        assert sum(r["length"] for r in own) == copies * len(ids)
        for r in own:
            found = np.frombuffer(r["token_ids"], "<u4").tolist()
            assert found == ids[r["_start"]:r["_start"] + r["length"]] and len(found) == r["length"]
            assert r["doc_tokens"] == len(ids)
    assert None in pieces
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= packing.CAPACITY and at & (at - 1) == 0


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(none, "text", ["doc_id"], packing.default_tokenizer()).count() == 0
