"""Personal data in texts: strict patterns, and weak supervision for what they miss.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers; a match that fails its check (digits, Luhn sum) is dropped.  That loses
values written side by side, as a phone number followed by a card number is one
long run of digits.

Looser candidates are therefore judged by labelers that each say yes, no or
nothing: patterns, word and prefix lists, and the words around.  Spark counts
how often each combination of votes occurs in the whole corpus.  From these
counts alone expectation-maximisation estimates how reliable each labeler is,
and a logistic classifier is fitted to the estimates.  Candidates it accepts are
added if they overlap no span found before.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from blotter.llm.text import map_texts
from blotter.session import materialize
from blotter.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
ACCEPT_AT = 0.9

# E-mail addresses are found from the @ on: searching the name first would read long words again and again.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Candidates: what one value of each kind usually looks like.
LOOSE = {
    "email": re.compile(r"(?<!\S)[^\s@]{1,64}@[^\s@]{3,255}"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])"),
    "card": re.compile(r"(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?!\w)"),
    "phone": re.compile(r"(?<![\w.])\+?[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-][0-9]{3}[\x20.-]?[0-9]{4}(?![\w])"),
}
TOP_DOMAINS = frozenset("com org net edu gov io info de fr es uk eu".split())
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
CUES = {
    "email": re.compile(r"mail|contact|write|correo|courriel|kontakt", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|adresse", re.I),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|tel|fax|mobile|anruf|llam", re.I),
}
AROUND = 40
SPANS = ArrayType(StructType([StructField(n, IntegerType()) for n in ("kind", "start", "end")]))
CANDIDATES = ArrayType(StructType([StructField(n, IntegerType()) for n in ("kind", "start", "end", "votes")]))
LABELERS = 5


def digits(text: str) -> str:
    """The ASCII digits in a text."""
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))]
    return sum(doubled) % 10 == 0


def email_spans(text: str) -> list[tuple[int, int]]:
    """All e-mail addresses, leftmost first."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        begin = at
        while begin > free and NAME.match(text[begin - 1]):
            begin -= 1
        if domain and begin < at:
            found.append((begin, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every strict match that passes its check, by kind and start."""
    found = [(0, a, b) for a, b in email_spans(text)] if "@" in text else []
    found += [(1, m.start(), m.end()) for m in IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m.group().split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            number = digits(m.group())
            if 13 <= len(number) <= 19 and passes_luhn(number):
                found.append((2, m.start(), m.end()))
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m.group())) <= 15]
    return found


def candidate_votes(kind: int, text: str, start: int, end: int) -> tuple[int, ...]:
    """Each labeler's vote on a candidate: 2 yes, 1 no, 0 nothing to say."""
    name, value = KINDS[kind], text[start:end]
    number = digits(value)
    before, after = text[max(start - AROUND, 0):start], text[end:end + AROUND]
    strict = any(k == kind and a == 0 and b == len(value) for k, a, b in strict_spans(value))
    if name == "email":
        listed = value.rstrip(".,;:!?)").rpartition(".")[2].lower() in TOP_DOMAINS
        form = value.count(".") <= 5 and ".." not in value
    elif name == "ip":
        listed, form = value.split(".")[0] not in ("0", "255"), not re.search(r"(?:^|\.)0[0-9]", value)
    elif name == "card":
        listed, form = number.startswith(CARD_STARTS), len(set(number)) > 3
    else:
        listed, form = value.startswith("+"), "(" in value or value.count("-") + value.count(" ") >= 2
    apart = (not before or before[-1].isspace()) and (not after or after[0].isspace() or after[0] in ".,;:!?)")
    return (2 if strict else 1, 2 if listed else 1, 2 if form else 1, 2 if apart else 1,
            2 if CUES[name].search(before) else 0)


def _scan(texts: list[bytes]) -> list[list]:
    strict, loose = [], []
    for raw in texts:
        text = raw.decode("utf-8", "replace")
        spans = strict_spans(text)
        strict.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
        found = []
        for kind, name in enumerate(KINDS):
            if name == "email" and "@" not in text:
                continue
            for m in LOOSE[name].finditer(text):
                code = 0
                for vote in candidate_votes(kind, text, m.start(), m.end()):
                    code = 3 * code + vote
                found.append({"kind": kind, "start": m.start(), "end": m.end(), "votes": code})
        loose.append(found)
    return [strict, loose]


def votes_of(codes: np.ndarray) -> np.ndarray:
    """One row of labeler votes per code."""
    return codes[:, None] // 3 ** np.arange(LABELERS - 1, -1, -1) % 3


def estimate_truth(votes: np.ndarray, count: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that candidates with each vote combination are real, by expectation-maximisation.

    Labelers are taken as independent given the truth; each has a share of yes and
    no votes for real and for false candidates, estimated from all counts.
    """
    cast = votes > 0
    truth = np.clip((votes == 2).sum(1) / np.maximum(cast.sum(1), 1), 0.05, 0.95)
    for _ in range(rounds):
        share = (truth @ count + 1) / (count.sum() + 2)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for k in range(votes.shape[1]):
            own = count * cast[:, k]
            yes = votes[:, k] == 2
            # A labeler is trusted to be right more often than not before any count is seen.
            right = ((own * truth) @ yes + 4) / (own @ truth + 5)
            wrong = ((own * (1 - truth)) @ yes + 1) / (own @ (1 - truth) + 5)
            odds += cast[:, k] * np.where(yes, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def fit_span_classifier(votes: np.ndarray, count: np.ndarray, truth: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic weights (bias first) of yes and no votes, fitted to the estimated truth."""
    x = np.hstack([np.ones((len(votes), 1)), votes == 2, votes == 1]).astype(float)
    w, share = np.zeros(x.shape[1]), count / count.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (share * (truth - p)) - 1e-4 * w)
        w += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return w


def accepted_votes(counts: DataFrame) -> list[tuple[int, int]]:
    """The (kind, votes) combinations whose candidates are personal data, from a table of kind, votes, count.

    There are at most 3 ** LABELERS combinations of each kind, whatever the corpus.
    """
    table, out = counts.toPandas(), []
    for kind, own in table.groupby("kind"):
        codes, count = own["votes"].to_numpy(np.int64), own["count"].to_numpy(float)
        votes = votes_of(codes)
        w = fit_span_classifier(votes, count, estimate_truth(votes, count))
        score = w[0] + (votes == 2) @ w[1:LABELERS + 1] + (votes == 1) @ w[LABELERS + 1:]
        out += [(int(kind), int(c)) for c, s in zip(codes, score) if s >= np.log(ACCEPT_AT / (1 - ACCEPT_AT))]
    return out


def find_personal_data(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, the strict spans, and all spans with those the classifier adds.

    Spans are (kind, start, end): the kind's position in ``KINDS``, code points, end
    exclusive, ordered by kind and start.  A null or empty text has none.
    """
    work = df.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(keep)], F.col(text_col).alias("_text"))
    scanned = materialize(map_texts(work, "_text", work.columns[:-1],
                                    [StructField("strict", SPANS), StructField("loose", CANDIDATES)], _scan), "spans")
    accepted = accepted_votes(scanned.select(F.explode("loose").alias("s")).groupBy("s.kind", "s.votes").count())
    codes = F.array(*[F.lit(k * 3 ** LABELERS + v) for k, v in accepted]).cast("array<int>")
    overlap = lambda s, t: (t["start"] < s["end"]) & (s["start"] < t["end"])
    free = scanned.withColumn("free", F.filter("loose", lambda s: F.array_contains(
        codes, s["kind"] * 3 ** LABELERS + s["votes"]) & ~F.exists("strict", lambda t: overlap(s, t))))
    # Of two additions that overlap, the one of the kind listed first stays.
    new = F.transform(
        F.filter("free", lambda s: ~F.exists("free", lambda t: (t["kind"] < s["kind"]) & overlap(s, t))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return free.select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(keep)], F.col("strict").alias("base_spans"),
                       F.array_sort(F.concat("strict", new)).alias("all_spans"))


def _listed(spans: str) -> F.Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def spans_of_kind(spans: str, kind: int) -> F.Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: strict spans per kind, their digest, and all spans."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")), "text", ["doc_id"])
    counts = [spans_of_kind("base_spans", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"),
                        _listed("all_spans").alias("spans"))
