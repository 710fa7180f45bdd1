"""The columns of the personal data query against the plain patterns.  All values are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from blotter.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind: str, value: str) -> bool:
    """Whether a match passes the check of its kind."""
    digits = [int(d) for d in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(part[-3:]) <= 255 and not part[:-3].strip("0") for part in value.split("."))
    if kind == "card":
        double = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(double) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_query_columns_equal_plain_patterns(spark, tmp_path):
    rnd = random.Random(4)
    parts = ["ann.b@mail.example.com", "é@b.c", "10.0.0.255", "1.2.3.400", "0001.2.3.4", "4539 1488 0343 6467", "+1 (202) 555-0143",
             "+44 20 7946 0958", "4539148803436467", "word", ",", "@", "+", "12-34", "x.y@z", "a@b.c.d-e."]
    texts = ["".join(rnd.choice(parts) + rnd.choice([" ", "", "; "]) for _ in range(rnd.randrange(12))) for _ in range(400)]
    texts += [None, "", "0" * 5000 + ".1.2.3", "9" * 5000 + ".1.2.3", "ann@example.org"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.document_personal_data(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r["doc_id"]] or ""
        spans = {kind: [(m.start(), m.end()) for m in re.finditer(pattern, text) if right(kind, m.group())]
                 for kind, pattern in PATTERNS.items() if len(text) < 5000 or kind == "ip"}
        if len(text) < 5000:
            assert [r[f"n_{kind}"] for kind in PATTERNS] == [len(own) for own in spans.values()]
            listed = [f"{kind}:{a}:{b}" for kind, own in spans.items() for a, b in own]
            assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
            every = [s.split(":") for s in r["spans"].split(",") if s]
            added = [(int(a), int(b)) for kind, a, b in every if f"{kind}:{a}:{b}" not in listed]
            assert len(every) == len(listed) + len(added)
            taken = [s for own in spans.values() for s in own]
            for i, (a, b) in enumerate(added):
                assert all(b <= c or d <= a for c, d in taken + added[:i])
        else:
            assert r["n_ip"] == len(spans["ip"])
