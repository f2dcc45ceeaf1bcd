"""URL filtering by rules and, where none fits, by the reputation of the host.

Pages that a rule allows or blocks are labelled outcomes. A host's rate of
blocked pages is drawn towards that of its registered domain, the domain's
towards its suffix's, and the suffix's towards the rate of all pages, each by
a beta-binomial prior whose strength the outcomes themselves determine. A page
is blocked if even a lower bound of its host's rate is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.llm.common import staged

# Suffixes of several labels below which domains are registered, for want of a full list.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "co.in", "com.br", "com.cn", "co.za")
BLOCKED_RATE = 0.5
# Standard deviations that the bound lies below the posterior mean.
BOUND = 1.64
# Least and most pages that a prior counts for.
PRIOR_PAGES = (1.0, 1000.0)
LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """Allow or block the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit("." + self.host))) & F.startswith(path, F.lit(self.path))


def parse_rule(verdict: str, text: str) -> Rule:
    """A rule from text like ``example.org/private/``."""
    host, slash, path = text.partition("/")
    return Rule(verdict, host, slash + path)


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """(domain, suffix) of a host without its port and user; a numeric address is its own domain and suffix.

    ``suffixes`` are rules as the public suffix list has them: ``co.uk``,
    ``*.ck`` for every name below ck, and ``!www.ck`` for one that is none.
    The longest that fits decides, or else the last label is the suffix. They
    become part of the plan, which bears the full list of some 10,000 rules,
    and must be written as hosts are (small letters, xn-- names).
    """
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    sizes: dict[tuple[str, int], list[str]] = {}
    for rule in suffixes:
        kind = rule[0] if rule[0] in "*!" else ""
        sizes.setdefault((kind, rule.count(".") + 1), []).append(rule.removeprefix("*.").removeprefix("!"))
    labels = F.lit(1)
    # The last rule tried decides: longer ones over shorter ones, exceptions over all.
    for kind, size in sorted(sizes, key=lambda k: (k[0] == "!", k[1])):
        tail = F.substring_index(name, ".", -(size - 1 if kind == "*" else size))
        fits = tail.isin(sizes[kind, size])
        if kind == "*":
            fits &= name != tail
        labels = F.when(fits, size - 1 if kind == "!" else size).otherwise(labels)
    address = name.rlike(r"^[\d.]+$|^\[")
    return tuple(
        F.when(address, name).otherwise(F.call_function("substring_index", name, F.lit("."), -(labels + more)))
        for more in (1, 0)
    )


def _prior_pages(groups: DataFrame) -> float:
    """Pages that a prior over ``groups`` counts for, from how far their rates spread (method of moments)."""
    n, rate = F.col("pages"), F.col("blocked") / F.col("pages")
    known = groups.where("pages > 0")
    s = known.agg(
        F.count("*").alias("k"), F.sum(n).alias("n"), F.sum("blocked").alias("b"),
        F.sum(n * n).alias("nn"), F.sum(n * rate * rate).alias("nrr"),
    ).first()
    least, most = PRIOR_PAGES
    if s["k"] < 2 or s["b"] in (0, s["n"]):
        return most
    mean = s["b"] / s["n"]
    spread = (s["nrr"] - s["n"] * mean * mean) / (mean * (1 - mean)) - (s["k"] - 1)
    room = s["n"] - s["nn"] / s["n"] - (s["k"] - 1)
    if spread <= 0 or room <= 0:
        return most
    return min(most, max(least, room / spread - 1))


def host_reputations(hosts: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``host``, ``blocked_rate`` and its lower bound ``blocked_bound`` from rows of (host, pages, blocked).

    ``pages`` counts the labelled pages of a host. A host without any has the
    rate of its domain, and so on up to the rate of all labelled pages.
    ``suffixes`` are those of ``registered_domain``.
    """
    domain, suffix = registered_domain(F.col("host"), suffixes)
    hosts = hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "pages", "blocked")
    total = hosts.agg(F.sum("pages"), F.sum("blocked")).first()
    prior = F.lit(((total[1] or 0) + 1) / ((total[0] or 0) + 2))
    rates = hosts
    for level in LEVELS:
        groups = hosts.groupBy(level).agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
        strength = F.lit(_prior_pages(groups))
        sums = groups.select(level, F.col("pages").alias("all"), F.col("blocked").alias("bad"))
        rates = rates.join(sums, level).withColumn("weight", strength + F.col("all"))
        rates = rates.withColumn("rate", (strength * prior + F.col("bad")) / F.col("weight")).drop("all", "bad")
        prior = F.col("rate")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return rates.select("host", F.col("rate").alias("blocked_rate"), (F.col("rate") - BOUND * deviation).alias("blocked_bound"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_rate`` of every page.

    The longest fitting rule decides; the rules are a list that a person
    keeps, and become part of the plan. Without a rule the host's reputation
    decides, with ``suffixes`` as in ``registered_domain``. A null url, or one
    without ``://``, has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):
        rule, ruled = F.when(r.fits(host, path), r.text).otherwise(rule), F.when(r.fits(host, path), r.verdict).otherwise(ruled)
    judged = parts.select("page_id", "host", "path", rule.alias("rule"), ruled.alias("ruled"))
    hosts = judged.groupBy("host").agg(F.count("ruled").alias("pages"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    reputations = staged(host_reputations(staged(hosts, "hosts"), suffixes), "host-reputations")
    by_host = F.when(F.col("blocked_bound") > BLOCKED_RATE, "block").otherwise("allow")
    return judged.join(reputations, "host").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "blocked_rate"
    )
