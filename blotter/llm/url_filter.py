"""URL verdicts: host and path rules first, a learned model for the rest.

The model is a logistic regression over hashed character n-grams of host and
path, learned from a small table of labelled URLs.  Parsing, rules and scores
are column expressions, so a URL is judged where it is read.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import fresh_name
from blotter.session import materialize
from blotter.sources.tables import table_path

# Verdict, host and path of each rule; a rule also holds for all subdomains of its host.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))
# Hand-labelled URLs: places that sell bets, adult content or pills, advertising trackers and link spam, and ordinary sites.
BLOCKED_URLS = (
    "https://casino-royal.example.com/en/120", "http://best-casino.example.org/play/44.html",
    "https://www.casino-bonus.example.com/de/9", "http://casino-win.example.org/fr/310/",
    "https://free-bets.example.com/en/77", "http://sports-bets.example.org/es/5130.html",
    "https://live-bets.example.com/odds?page=2", "http://m.free-bets.example.org/fr/881",
    "https://adult-x.example.com/en/31", "http://adult-video.example.org/fr/7120/",
    "https://www.adult-chat.example.com/es/64", "http://xxx-adult.example.org/de/18.html",
    "https://poker-win.example.com/en/2251", "http://free-poker.example.org/es/90",
    "https://lucky-casino.example.com/es/8", "http://online-casino.example.org/en/73", "http://bets-now.example.org/de/5",
    "https://slots-win.example.com/de/415/", "http://cheap-pills.example.org/en/630",
    "https://free-pills.example.com/fr/12.html", "http://xxx-cams.example.org/en/7708",
    "http://m.ads-track.example.com/fr/903", "https://ads-click.example.org/en/12", "http://track-click.example.org/es/4",
    "https://www.ads-server.example.com/de/66", "http://www.spam-farm.example.com/de/77",
    "https://spam-links.example.org/fr/310", "http://link-farm.example.com/en/5", "https://spam-blog.example.org/es/81",
)
ALLOWED_URLS = (
    "https://www.example.com/en/120", "http://www.example.org/de/44.html", "https://blog.example.com/fr/310/",
    "http://blog.example.org/en/9", "https://m.example.com/es/77", "http://m.example.org/en/5130.html",
    "https://news.example.com/de/881", "http://news.example.org/es/31/", "https://docs.example.com/en/7120",
    "http://docs.example.org/fr/64", "https://shop.example.com/fr/18.html", "http://forum.example.org/de/2251",
    "https://library.example.com/es/90", "http://museum.example.org/en/415/", "https://weather.example.com/en/630",
    "http://recipes.example.org/fr/12.html", "https://city-council.example.com/de/7708",
    "http://health-advice.example.org/en/3300", "https://m.garden.example.com/en/52?page=2",
    "http://blog.travel.example.org/es/918", "https://science.example.com/fr/7/", "http://school.example.org/de/61",
    "https://free-software.example.com/en/14", "http://open-data.example.org/es/2040.html",
    "https://adult-education.example.com/en/83", "http://www.winter-sports.example.org/fr/39",
    "https://www.garden.example.com/en/1", "http://www.music.example.org/es/25/", "https://www.trains.example.com/de/6",
    "http://www.history.example.org/en/870.html", "https://www.kitchen.example.com/fr/54", "http://www.example.com/es/3",
    "https://m.theatre.example.org/de/19", "http://m.example.com/fr/702/", "https://blog.example.org/es/8.html",
    "http://www.example.org/en/46", "https://www.example.com/fr/11/", "https://m.trains.example.org/fr/5",
    "https://farm-shop.example.org/en/20", "http://race-track.example.com/fr/8", "https://www.linked-data.example.org/en/3",
)
GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 4096
BLOCK_AT = 0.6


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as (verdict, rule), or null."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*[
        F.when(((host == h) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p)),
               F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule"))) for v, h, p in longest])


def character_grams(text: Column, length: int) -> Column:
    """Every run of ``length`` characters of ``^text$``; the whole of it if it is shorter."""
    # All digits count alike: page numbers say nothing.
    marked = F.concat(F.lit("^"), F.translate(text, "123456789", "000000000"), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - (length - 1), F.lit(1))),
                       lambda i: F.substring(marked, i, F.lit(length)))


def gram_buckets(host: Column, path: Column) -> Column:
    """The buckets of all character n-grams of host and path, each once."""
    every = F.concat(*[F.transform(character_grams(text, n), lambda g: F.concat(F.lit(mark), g))
                       for text, mark in ((host, "h"), (path, "p")) for n in GRAM_LENGTHS])
    return F.array_distinct(F.transform(every, lambda g: F.pmod(F.xxhash64(g), F.lit(BUCKETS)).cast("int")))


def train_url_model(labelled: DataFrame) -> tuple[list[float], float]:
    """(weight of each bucket, bias) from a table of labelled URLs: url, blocked (0 or 1)."""
    found = gram_buckets(url_host(F.col("url")), url_path(F.col("url")))
    dense = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)),
                        lambda i: F.array_contains(F.col("found"), i).cast("double"))
    # Written first, or the buckets would be found anew for each element of the vector.
    rows = materialize(labelled.where("url is not null and blocked in (0, 1)").select(
        F.col("blocked").cast("double").alias("label"), found.alias("found")), "labelled-urls").select(
        "label", array_to_vector(dense).alias("features"))
    model = LogisticRegression(maxIter=60, regParam=0.0005, standardization=False).fit(rows)
    return [float(w) for w in model.coefficients], float(model.intercept)


def judge_urls(df: DataFrame, url_col: str, model: tuple[list[float], float], rules=RULES) -> DataFrame:
    """``df`` with host, path, rule, verdict and score (the model's probability that a URL is to be blocked).

    A null URL or one without :// has an empty host and path; no rule fits it and
    the model judges the empty strings.  Columns of ``df`` with these names are
    kept, the new ones then begin with underscores.
    """
    weights, bias = model
    table = F.lit(weights)
    names = {n: fresh_name(df, n) for n in ("host", "path", "rule", "verdict", "score")}
    host, path = F.col(names["host"]), F.col(names["path"])
    total = F.aggregate(gram_buckets(host, path), F.lit(bias), lambda s, b: s + F.get(table, b))
    fit = fresh_name(df, "fit")
    judged = df.withColumns({names["host"]: url_host(F.col(url_col)), names["path"]: url_path(F.col(url_col))}) \
        .withColumns({fit: rule_of(host, path, rules), names["score"]: 1 / (1 + F.exp(-total))})
    return judged.withColumns({
        names["rule"]: F.col(fit)["rule"],
        names["verdict"]: F.coalesce(F.col(fit)["verdict"],
                                     F.when(F.col(names["score"]) >= BLOCK_AT, "block").otherwise("allow")),
    }).drop(fit)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The hand-labelled URLs as a table: url, blocked."""
    rows = [(u, 1) for u in BLOCKED_URLS] + [(u, 0) for u in ALLOWED_URLS]
    parts = [F.struct(F.lit(u).alias("url"), F.lit(b).alias("blocked")) for u, b in rows]
    return spark.range(1).select(F.inline(F.array(*parts)))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, the rule that decides, the verdict and the model's score."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    judged = judge_urls(pages, "url", train_url_model(labelled_urls(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
