"""URL filters: host and path rules, then a weighted vocabulary of terms.

A rule names a host, which stands for all its subdomains too, and the start of
a path; the longest fitting rule decides.  Other URLs are searched for the
terms of a vocabulary with an Aho-Corasick automaton.  A term counts only where
no letter or digit touches it.  One strict term, or ``soft_limit`` distinct
soft ones, block a URL.

Null URLs and URLs without ``://`` have an empty host and path; no rule fits
them, and the terms decide (a null URL holds none and is allowed).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that block a URL by themselves.
STRICT_TERMS = ("porn", "xxx", "hentai", "camgirls", "escort-service", "spam", "warez", "phishing")
#: Terms of which several different ones block a URL.
SOFT_TERMS = ("adult", "bet", "bets", "bonus", "casino", "cheap", "dating", "escort", "free", "loan", "nude",
              "pharmacy", "pills", "poker", "sex", "slots", "torrent", "viagra", "win")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains below a path."""

    verdict: str
    host: str
    path: str


def _term_counter(strict: Sequence[str], soft: Sequence[str]):
    """A function from a lower-case URL to its distinct strict and soft terms."""
    automaton = ahocorasick.Automaton()
    for kind, terms in enumerate((soft, strict)):
        for term in terms:
            automaton.add_word(term, (term, kind))
    automaton.make_automaton()

    def count(url: str) -> tuple[int, int]:
        found: tuple[set[str], set[str]] = set(), set()
        for end, (term, kind) in automaton.iter(url):
            start = end + 1 - len(term)
            if not url[start - 1:start].isalnum() and not url[end + 1:end + 2].isalnum():
                found[kind].add(term)
        return len(found[1]), len(found[0])

    return count


def judge_urls(pages: DataFrame, rules: Sequence[Rule], strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per page: id, ``host``, ``path``, the deciding ``rule`` or null, ``verdict`` and term counts."""
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("strict_terms int, soft_terms int")
    def terms(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = _term_counter(strict, soft)
        for part in urls:
            yield pd.DataFrame([count(u) for u in part], columns=["strict_terms", "soft_terms"])

    def group(k: int) -> Column:
        return F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)

    parts = pages.select(
        F.col(id_col).alias("page_id"), F.translate(group(1), _UPPER, _LOWER).alias("host"), group(2).alias("path"),
        terms(F.translate(F.coalesce(F.col(url_col), F.lit("")), _UPPER, _LOWER)).alias("terms"))
    fits = [(r, ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    rule, decided = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r, fit in reversed(fits):
        rule = F.when(fit, r.host + r.path).otherwise(rule)
        decided = F.when(fit, r.verdict).otherwise(decided)
    by_terms = F.when((F.col("terms.strict_terms") > 0) | (F.col("terms.soft_terms") >= soft_limit), "block").otherwise("allow")
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(decided, by_terms).alias("verdict"),
                        "terms.strict_terms", "terms.soft_terms")
