"""The text operators on small tables made up for these tests, against plain calculations."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from blotter.llm import (
    bpe, decontamination, exact_dedup, language_model, personal_data, simhash_dedup, substring_dedup, toxicity,
)

SCHEMA = "doc_id long, text string, score string, _text string"


def rows_of(seed: int) -> list[tuple]:
    """Made-up texts: ordinary, empty, null, very long, repeated, upper case, and rows without an id."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rnd.choices(words, k=rnd.randrange(1, 160))) for _ in range(60)]
    shared = " ".join(rnd.choices(words, k=60))
    texts += [f"{t[:80]} {shared} {t[-50:]}" for t in texts[:15]]
    texts += [texts[3]] * 12 + [texts[4].upper(), "", None, "É é", "é É", "a " * 200, " ".join(rnd.choices(words, k=30_000))]
    rows = [(i, t, "s", None) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, texts[7], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return rows_of(1)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_exact_copies(docs, rows, none):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").encode().lower()].append(i)
    got = exact_dedup.mark_copies(docs, "doc_id", "text", ["doc_id", "text"]).collect()
    assert len(got) == len(rows)
    for r in got:
        content = (r["text"] or "").encode().lower()
        assert r["_size"] == len(groups[content])
        assert r["_keep_id"] == max((i for i in groups[content] if i is not None), default=None)
        assert bytes(r["_digest"]) == hashlib.sha256(content).digest()
    kept = [r for r in got if r["_kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["_keep_id"] for r in kept)
    assert exact_dedup.drop_copies(None, none, "").count() == 0


def test_copies_that_span_partitions(spark):
    copies = spark.range(4000).selectExpr("id as doc_id", "'Same' as text")
    got = exact_dedup.mark_copies(copies, "doc_id", "text", ["doc_id"])
    assert got.selectExpr("min(_size)", "max(_size)", "min(_keep_id)", "sum(int(_kept))").first()[:] == (4000, 4000, 3999, 1)


def test_near_copies(docs, rows, none):
    marks = {(i, t): simhash_dedup.fingerprint((t or "").encode()) for i, t, *_ in rows}
    ids = list(marks)
    group = {k: k for k in ids}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in ids:
        for b in ids:
            if (marks[a] ^ marks[b]).bit_count() <= 4:
                group[root(a)] = root(b)
    smallest = {}
    for k in ids:
        if k[0] is not None:
            smallest[root(k)] = min(k[0], smallest.get(root(k), k[0]))
    want = collections.Counter((i, smallest.get(root((i, t)))) for i, t, *_ in rows)
    got = simhash_dedup.near_duplicate_groups(docs, "doc_id", "text").collect()
    assert collections.Counter((r["id"], r["component_id"]) for r in got) == want
    assert simhash_dedup.drop_near_copies(None, none, "").count() == 0


@pytest.mark.parametrize("bits, key_segments", [(0, 2), (1, 2), (3, 2), (4, 2), (1, 3), (2, 3), (4, 3)])
def test_near_fingerprints_miss_no_pair(spark, bits, key_segments):
    rnd = random.Random(bits)
    values = [rnd.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(1, 7))) for v in values for _ in range(4)]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    got = simhash_dedup.near_fingerprints(prints, bits, key_segments).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
    assert {tuple(r) for r in got} == want


def test_repeated_windows_go(docs, rows, none):
    window, count = 35, collections.Counter()
    for _, text, *_ in rows:
        words = words_of(text)
        count.update(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    want = collections.Counter()
    for i, text, *_ in rows:
        words, gone = words_of(text), set()
        for s in range(len(words) - window + 1):
            if count[tuple(words[s:s + window])] > 1:
                gone.update(range(s, s + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        want[(i, len(words), len(gone), kept)] += 1
    got = substring_dedup.remove_repeats(docs, "doc_id", "text").collect()
    assert collections.Counter(tuple(r) for r in got) == want
    assert substring_dedup.remove_repeats(none, "doc_id", "text").count() == 0


def test_word_counts_and_scores(docs, rows, none):
    learn = [t for i, t, *_ in rows if i is not None and i % 3]
    count = collections.Counter(w for t in learn for w in [*(t or "").encode().lower().split(), None])
    total = sum(count.values())
    got = language_model.score_texts(docs, "text", docs["doc_id"] % 3 != 0, ["doc_id", "text"],
                                     classed_words=40, frequent_words=100).collect()
    assert len(got) == len(rows)
    for r in got:
        own = [*(r["text"] or "").encode().lower().split(), None]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in count for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert language_model.score_texts(none, "text", none["doc_id"] > 0, ["doc_id"]).count() == 0


def test_rare_words_have_classes(spark):
    rnd = random.Random(4)
    things, acts = [[f"{kind}{i}" for i in range(150)] for kind in ("thing", "act")]
    # Made-up phrases: things stand after "the", acts after "to"; the first ten of each are frequent.
    texts = [f"the {rnd.choice(things[:10] * 30 + things)} wants to {rnd.choice(acts[:10] * 30 + acts)}" for _ in range(6000)]
    texts += [f"the {a} wants to {b}" for a, b in zip(things, acts)]
    pairs = list(zip(things[100:], acts[100:]))
    asked = [f"the {a} wants to {b}" for a, b in pairs] + [f"the {b} wants to {a}" for a, b in pairs]
    docs = spark.createDataFrame(list(enumerate([*asked, *texts])), "doc_id long, text string")
    for frequent_words in (30, 1000):
        got = language_model.score_texts(docs, "text", docs["doc_id"] >= len(asked), ["doc_id"], classed_words=23,
                                         frequent_words=frequent_words).where(f"doc_id < {len(asked)}").collect()
        score = {r["doc_id"]: r["score"] for r in got}
        assert all(score[i] > score[i + len(pairs)] + 1 for i in range(len(pairs)))


def test_toxic_texts_are_found(spark, none):
    rnd = random.Random(3)
    plain, rude = [f"w{i}" for i in range(200)], ["vokka", "brelt"]  # made-up insults
    rows = []
    for i in range(900):
        words = rnd.choices(plain, k=60)
        if i % 5 == 0:
            words[10], words[40] = rude
        rows.append((i, " ".join(words), i % 5 == 0))
    rows += [(900, None, False), (901, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth boolean")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows[:600]] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels, "doc_id", "text", "toxic")
    got = toxicity.score_toxicity(docs, "text", model, ["doc_id", "truth"]).where("doc_id >= 600").collect()
    assert all((r["score"] >= 0.7) == r["truth"] for r in got)
    untaught = toxicity.train_toxicity(none, labels, "doc_id", "text", "toxic")
    assert toxicity.score_toxicity(docs, "text", untaught, []).where("score > 0.01").count() == 0


def test_toxicity_model_equals_a_plain_learner(spark):
    """The same steps word by word, with a dictionary per coefficient instead of hashed arrays."""
    rnd = random.Random(8)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(12)], k=rnd.randrange(0, 9))) for _ in range(60)]
    labels = [int("w3 w4" in t or "w5" in t.split()) for t in texts]

    def features(text):
        words = text.split()
        return {*words, *zip(words, words[1:]), *((a, None, b) for a, b in zip(words, words[2:]))}

    alpha, beta, l1, l2 = 2.0, 1.0, 0.3, 0.01
    z, n = collections.defaultdict(float), collections.defaultdict(float)

    def weight(f):
        pull = l1 if f != "bias" else 0
        if abs(z[f]) <= pull:
            return 0.0
        return -(z[f] - math.copysign(pull, z[f])) / ((beta + math.sqrt(n[f])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(3):
        for k in order.permutation(len(texts)):
            own = {f: weight(f) for f in [*features(texts[k]), "bias"]}
            slope = 1 / (1 + math.exp(-sum(own.values()))) - labels[k]
            for f, w in own.items():
                z[f] += slope - (math.sqrt(n[f] + slope ** 2) - math.sqrt(n[f])) / alpha * w
                n[f] += slope ** 2
    want = [1 / (1 + math.exp(-sum(map(weight, [*features(t), "bias"])))) for t in texts]

    index = toxicity._distinct_features([t.encode() for t in texts])[0]
    assert [len(i) for i in index] == [len(features(t)) for t in texts]
    weights, bias = toxicity.ftrl_weights(list(zip(index, labels)), 3, alpha, beta, l1, l2)
    used = np.flatnonzero(weights)
    assert 0 < len(used) < len({f for t in texts for f in features(t)})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = toxicity.score_toxicity(docs, "text", (used, weights[used], bias), ["doc_id"]).collect()
    assert np.allclose([r["score"] for r in sorted(got)], want)


def test_benchmark_items_are_found(spark, docs, none):
    rnd = random.Random(5)
    words = [f"v{i}" for i in range(4000)]
    items = [(k, " ".join(rnd.choices(words, k=rnd.randrange(14, 60)))) for k in range(30)] + [(None, "x"), (31, None), (32, "")]
    texts = [" ".join(rnd.choices(words, k=300)) for _ in range(80)]
    truth = set()
    for k in range(30):
        own = items[k][1].split()
        if k % 3 == 0:
            own[len(own) // 2] = "reworded"
        at = rnd.randrange(300)
        texts[k] = " ".join([*texts[k].split()[:at], *own, *texts[k].split()[at:]])
        truth.add((k, k))
    corpus = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_items(corpus, "text", benchmark, "item_id", "text", ["doc_id"]).collect()
    assert len(found) == len(texts) + 2
    assert {(r["doc_id"], m["item_id"]) for r in found for m in r["matches"]} == truth
    for docs_, items_ in ((none, benchmark), (docs, benchmark.limit(0))):
        empty = decontamination.find_benchmark_items(docs_, "text", items_, "item_id", "text", ["doc_id"])
        assert empty.where("size(matches) > 0").count() == 0


def test_benchmark_items_without_their_rarest_words_are_found(spark):
    rnd = random.Random(6)
    common = [f"c{i}" for i in range(400)]
    texts, items = [rnd.choices(common, k=300) for _ in range(80)], []
    for k in range(10):
        item = rnd.sample(common, 50)
        reworded = list(item)
        for i in range(8):
            item[6 * i], reworded[6 * i] = f"rare{k}x{i}", f"new{k}x{i}"
        texts[k][100:100] = reworded
        texts[40 + k] += item[:48:6]
        items.append((k, " ".join(item)))
    corpus = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_benchmark_items(corpus, "text", spark.createDataFrame(items, "item_id long, text string"),
                                                 "item_id", "text", ["doc_id"]).collect()
    assert {(r["doc_id"], m["item_id"]) for r in found for m in r["matches"]} == {(k, k) for k in range(10)}


def test_tokens_equal_the_tokenizers_library(docs, rows, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    right = Tokenizer.from_file(path)
    coder = bpe.BytePairCoder(open(path, encoding="utf-8").read())
    rnd, signs = random.Random(2), [*" \t\n\r\x0b\x1c\x85\u00a0\u3000'sdtlrem aab09٣½éßΩ中🙂", "<|endoftext|>", "'ll", "  "]
    texts = ["".join(rnd.choices(signs, k=rnd.randrange(30))) for _ in range(3000)]
    ids = [e.ids for e in right.encode_batch(texts, add_special_tokens=False)]
    got = coder.encode(texts)
    assert [list(memoryview(g).cast("I")) for g in got] == ids
    assert [coder.decode(g) for g in got] == [right.decode(i, skip_special_tokens=False) for i in ids]
    coded = bpe.encode_texts(docs, "text", path, docs.columns).collect()
    assert len(coded) == len(rows) and all(r["decoded"] == (r["text"] or "") for r in coded)
    assert bpe.encode_texts(none, "text", path, ["doc_id"]).count() == 0


def test_personal_data(spark, none):
    # All of these values are made up for the test.
    texts = ["write to ann.b+1@mail.example.com.", "a@b c@d.org@e.fr", "host 10.0.0.255 or 1.2.3.400 or 1.2.3.4.5.6.7.8",
             "card 4539 1488 0343 6467, not 4539 1488 0343 6468", "call +1 (202) 555-0143 now", "+12 34",
             "call +1 (202) 555-0143 4539148803436467 end", None, "", "9" * 3000, "x" * 50_000 + "@y.z"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 3)], "doc_id long, text string")
    got = personal_data.find_personal_data(docs, "text", ["doc_id", "text"]).collect()
    assert len(got) == len(docs.collect())
    for r in got:
        base = [tuple(s) for s in r["base_spans"]]
        if len(r["text"] or "") < 5000:
            assert [s[1:] for s in base if s[0] == 0] == [m.span() for m in email.finditer(r["text"] or "")]
        assert set(base) <= {tuple(s) for s in r["all_spans"]}
    kinds = [[s["kind"] for s in r["base_spans"]] for r in sorted(got, key=lambda r: r["doc_id"])[:11]]
    assert kinds == [[0], [0], [1, 1, 1], [2], [3], [], [], [], [], [], [0]]
    assert personal_data.find_personal_data(none, "text", ["doc_id"]).count() == 0


def test_sketch_grows_with_the_texts():
    assert substring_dedup.sketch_bits(0) == substring_dedup.LEAST_CELL_BITS
    for size in (10**9, 30 * 10**9):  # a text holds about one anchor in 60 bytes
        load = size / 60 / 2 ** substring_dedup.sketch_bits(size)
        assert (1 - math.exp(-load)) ** substring_dedup.ROWS < 0.05


def test_a_passage_in_the_texts_of_many_tasks(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"a{i} {passage} z{i}") for i in range(200)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "id long, text string").repartition(20), "id", "text")
    assert {tuple(r) for r in got.collect()} == {(i, 42, 40, f"a{i} z{i}") for i in range(200)}
