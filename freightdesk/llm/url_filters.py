"""URL filter: host and path rules first, then a weighted vocabulary of tell-tale terms.

An Aho-Corasick automaton finds every term of the vocabulary in one pass over a URL,
however long the vocabulary is. A term counts only as a word of its own: the characters
before and after it must not be letters (``-``, ``.``, ``/``, digits and the ends are fine),
so ``sex`` is not found in ``essex``. One strict term blocks a URL; soft terms are harmless
alone and block it only when several different ones come together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that block a URL alone.
STRICT_TERMS = (
    "adult", "camgirl", "camgirls", "casino", "casinos", "escort", "escorts", "hentai", "malware",
    "milf", "nude", "nudes", "phishing", "poker", "porn", "porno", "pornography", "roulette",
    "sex", "spam", "viagra", "warez", "xxx",
)
#: Terms that block a URL when several different ones are in it.
SOFT_TERMS = (
    "ads", "adserver", "affiliate", "banner", "bet", "bets", "betting", "bonus", "cheap", "click",
    "coupon", "crack", "dating", "deal", "deals", "discount", "download", "farm", "free", "hot",
    "jackpot", "keygen", "loan", "loans", "lottery", "lotto", "money", "offer", "pharmacy", "pill",
    "pills", "popup", "prize", "promo", "replica", "slots", "torrent", "track", "tracker",
    "tracking", "win", "winner",
)
SOFT_NEEDED = 2


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        found.add_word(term.lower(), (term.lower(), True))
    found.make_automaton()
    return found


def term_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[set[str], set[str]]:
    """The distinct strict and soft terms that stand in ``url`` as words of their own."""
    url, hits = url.lower(), (set(), set())
    for end, (term, is_strict) in _automaton(strict, soft).iter(url):
        before, after = end - len(term), end + 1
        if (before < 0 or not url[before].isalpha()) and (after == len(url) or not url[after].isalpha()):
            hits[not is_strict].add(term)
    return hits


def host_and_path(url: str) -> tuple:
    """Columns with the host (ASCII letters in lower case) and path of a URL column.

    Both are empty if the URL is null or has no ``://``.
    """
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, needed: int = SOFT_NEEDED) -> DataFrame:
    """``pages`` with host, path, rule, verdict, strict_terms and soft_terms.

    ``rules`` are (verdict, "host/path") pairs. A rule fits its host and all subdomains if
    the URL's path starts with the rule's; of several the longest decides. Without a fitting
    rule the vocabulary decides: ``block`` or ``allow``. A null or malformed URL has no host
    and is allowed unless its text holds blocked terms. Columns of these names are replaced.
    """
    host, path = host_and_path("url")
    judged = pages.withColumn("host", host).withColumn("path", path)
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) \
            & F.col("path").startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)

    @F.pandas_udf("strict array<string>, soft array<string>")
    def terms(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in parts:
            hits = [term_hits(u or "", strict, soft) for u in pa.array(urls, pa.string()).to_pylist()]
            yield pd.DataFrame({"strict": [sorted(a) for a, _ in hits],
                                "soft": [sorted(b) for _, b in hits]})

    bad = (F.size("strict_terms") > 0) | (F.size("soft_terms") >= needed)
    return (judged.withColumn("rule", rule).withColumn("ruled", verdict)
            .withColumn("hits", terms("url"))
            .withColumn("strict_terms", F.col("hits.strict")).withColumn("soft_terms", F.col("hits.soft"))
            .withColumn("verdict", F.coalesce("ruled", F.when(bad, "block").otherwise("allow")))
            .drop("ruled", "hits"))
