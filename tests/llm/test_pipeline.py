"""The corpus pipeline keeps exactly the documents that a plain replay of its stages keeps."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from blotter.llm import decontamination, simhash_dedup, toxicity


def plain_fingerprint(text: str) -> int:
    """The majority bits of the hashes of a text's four-word shingles."""
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def first_of_groups(prints: dict[int, int]) -> set[int]:
    """The smallest id of every group of ids linked by at most 4 differing bits."""
    group = {i: i for i in prints}
    links = [(a, b) for a, b in itertools.combinations(sorted(prints), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return set(group.values())


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def test_groups_of_the_documents_table(spark, sf001, documents):
    got = {r["doc_id"]: r for r in simhash_dedup.document_groups(spark, sf001).collect()}
    prints = {i: plain_fingerprint(t) for i, t in documents.items()}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["component_id"] for r in got.values()} == first_of_groups(prints)


def test_pipeline_keeps_what_a_replay_keeps(spark, sf001, documents):
    from tokenizers import Tokenizer

    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, sf001).collect()}
    toxic = {r["doc_id"] for r in toxicity.score_documents(spark, sf001).where("predicted = 1").collect()}
    held = {r["doc_id"] for r in decontamination.contaminated_documents(spark, sf001).collect()}
    last = {t.encode().lower(): i for i, t in sorted(documents.items()) if i not in toxic}
    firsts = first_of_groups({i: plain_fingerprint(documents[i]) for i in last.values()})
    assert toxic and held and len(firsts) < len(last) < len(documents) - len(toxic)
    assert set(got) == firsts - held
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.no_truncation()
    coder.no_padding()
    for i, row in got.items():
        ids = coder.encode(documents[i], add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)


def common_share(item: list[bytes], words: list[bytes]) -> float:
    """Length of the longest common subsequence as a share of the item's words."""
    best = np.zeros(len(item) + 1, np.int64)
    own = np.array(item)
    for word in words:
        longer = np.where(own == word, best[:-1] + 1, 0)
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], longer))
    return best[-1] / len(item)


def test_benchmark_items_of_the_documents_table(spark, sf001, documents):
    """Items held word for word are all found, and whatever is found shares most of its words in order."""
    items = {r["item_id"]: (r["text"] or "").encode().lower().split()
             for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    words = {i: t.encode().lower().split() for i, t in documents.items()}
    joined = {i: b" %s " % b" ".join(w) for i, w in words.items()}
    verbatim = {(i, k) for k, item in items.items() if item for i, text in joined.items() if b" %s " % b" ".join(item) in text}
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated_documents(spark, sf001).collect()}
    assert verbatim and verbatim <= found
    assert all(common_share(items[k], words[i]) >= decontamination.MIN_SHARE for i, k in found)
