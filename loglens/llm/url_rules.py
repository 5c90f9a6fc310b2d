"""URL filtering by many pattern rules.

A rule is a regular expression over a URL's host and path. Trying every rule on
every URL would cost their product. Each rule is instead indexed by one literal
token that every match must hold: the one that the fewest URLs have. A URL
fetches the rules indexed under its own tokens, and only those run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path joined; ``tokens`` are in every match. The highest rank wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, site: str, rank: int | None = None) -> UrlRule:
    """A rule like ``example.com/de/``: the host with all subdomains, and paths that start so. Longer ones win."""
    host, slash, path = site.partition("/")
    labels = [x for x in re.split(r"[^a-z0-9]+", host) if x]
    # The last part of a path may go on in the URL, so it counts as a token only where the rule ends it.
    parts = re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
    return UrlRule(site, verdict, rf"^([^/]*\.)?{re.escape(host)}{slash}{re.escape(path)}", (*labels, *map(str.lower, parts)), len(site) if rank is None else rank)


def word_rule(verdict: str, word: str, rank: int = 0) -> UrlRule:
    """A rule for hosts that have ``word`` as a whole part between dots, hyphens or the ends."""
    return UrlRule(word, verdict, rf"^([^/]*[.-])?{re.escape(word)}([.-][^/]*)?(/|$)", tuple(x for x in re.split(r"[^a-z0-9]+", word) if x), rank)


SITE_RULES = (
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
)

# Parts of host names that mark adult, gambling, piracy and link-farm sites.
UNWANTED_WORDS = ("adult", "porn", "xxx", "sex", "casino", "poker", "betting", "viagra", "warez", "torrent", "spam", "spam-farm", "link-farm", "clickbait", "malware", "phishing")
WORD_RULES = tuple(word_rule("block", word) for word in UNWANTED_WORDS)


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL, both empty for null or without ``://``; only A-Z are lower-cased, and only in the host."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.lit(2**31 - 1))).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^([^?#]*)", 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"(?s)^([^/]*)", 1), UPPER, LOWER), F.regexp_extract(rest, r"(?s)^[^/]*(.*)", 1)


def tokens_of(host: Column, path: Column) -> Column:
    """The distinct letter-and-digit tokens of a URL, lower-cased."""
    return F.array_distinct(F.filter(F.split(F.translate(F.concat(host, path), UPPER, LOWER), "[^a-z0-9]+"), lambda x: x != ""))


def _indexed(rules: tuple[UrlRule, ...], counts: dict[str, int]) -> list[tuple]:
    rows = []
    for rule in rules:
        if not rule.tokens:
            raise ValueError(f"rule {rule.name!r} has no literal token to index it by")
        rows.append((min(rule.tokens, key=lambda t: (counts.get(t, 0), t)), rule.name, rule.verdict, rule.pattern, rule.rank))
    return rows


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], default: str = "allow") -> DataFrame:
    """``pages`` (with a url) and host, path, rule and verdict of each row.

    Of the rules that match, the one with the highest rank decides, then the
    first by name; without one, rule is null and the verdict is ``default``. An
    empty or null url matches none. Columns of ``pages`` with the new names are
    replaced.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col("url"))
    parts = pages.select(*names, host.alias("host"), path.alias("path"))
    wanted = sorted({t for rule in rules for t in rule.tokens})
    # The counts have a row for each token of a rule at most.
    tokens = F.explode(F.array_intersect(tokens_of(F.col("host"), F.col("path")), F.array(*map(F.lit, wanted)))).alias("token")
    counts = {r["token"]: r["count"] for r in parts.select(tokens).groupBy("token").count().collect()}
    index: dict[str, list[Column]] = {}
    for token, name, verdict, pattern, rank in _indexed(rules, counts):
        fields = {"rank": rank, "name": name, "verdict": verdict, "pattern": pattern}
        index.setdefault(token, []).append(F.struct(*(F.lit(v).alias(k) for k, v in fields.items())))
    # Spark folds the index into one constant of the plan, as large as the rule list whatever the number of URLs.
    lookup = F.create_map(*(x for token, held in index.items() for x in (F.lit(token), F.array(*held))))
    keys = F.array_intersect(tokens_of(F.col("host"), F.col("path")), F.array(*map(F.lit, index)))
    candidates = F.flatten(F.transform(keys, lambda t: F.element_at(lookup, t)))
    whole = F.concat("host", "path")
    fitting = F.filter(candidates, lambda r: F.regexp_like(whole, r["pattern"]))
    best = F.array_min(F.transform(fitting, lambda r: F.struct((-r["rank"]).alias("order"), r["name"].alias("name"), r["verdict"].alias("verdict"))))
    judged = parts.withColumn("__best", best)
    return judged.select(*names, "host", "path", F.col("__best.name").alias("rule"), F.coalesce("__best.verdict", F.lit(default)).alias("verdict"))


def run_judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: by the site rules, else by unwanted words in the host."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    sites = [rule.name for rule in SITE_RULES]
    judged = judge_urls(pages, SITE_RULES + WORD_RULES)
    return judged.select("page_id", "host", "path", F.when(F.col("rule").isin(sites), F.col("rule")).alias("rule"), "verdict")
