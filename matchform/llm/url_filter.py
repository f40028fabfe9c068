"""Judging URLs by host rules and a weighted vocabulary.

An Aho-Corasick automaton finds the terms of the vocabulary in one pass over
each URL. A term counts where it stands as a word of its own, between
characters that are not letters or digits. One strict term, or several
different soft terms, block a URL. Rules for a host and path go first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms of which one is enough: names of goods and services that web filters commonly block, without other use
STRICT_TERMS = ("casino", "escort", "hentai", "malware", "phishing", "porn", "porno", "viagra", "warez", "xxx")
# Terms that good URLs use too, so that several must meet
SOFT_TERMS = ("bet", "bets", "cheap", "crack", "free", "lottery", "nude", "pills", "poker", "sex", "slots", "tracker", "webcam")
# Everyday words, which count as soft terms in a host's name only
HOST_TERMS = (
    "ads", "adult", "bonus", "buy", "click", "deal", "discount", "farm", "loan", "popup", "prize", "spam", "track", "win",
)
SOFT_LIMIT = 2
_HOST = re.compile(r"[^/?#]*")


class Rule(NamedTuple):
    """A verdict for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...], in_host: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for terms, kind in ((in_host, "host"), (soft, "soft"), (strict, "strict")):
        for term in terms:
            found.add_word(term, (term, kind))
    found.make_automaton()
    return found


def vocabulary_hits(
    url: str, strict: tuple[str, ...], soft: tuple[str, ...], in_host: tuple[str, ...] = (),
) -> tuple[int, int]:
    """Occurrences of strict terms and number of different soft terms that stand alone in ``url``.

    Terms of ``in_host`` are soft ones that count in the host's name only.
    """
    if not strict and not soft and not in_host:
        return 0, 0
    url, n_strict, softs = url.lower(), 0, set()
    scheme, mark, rest = url.partition("://")
    host_end = len(scheme) + len(mark) + len(_HOST.match(rest)[0]) if mark else 0
    for last, (term, kind) in _automaton(strict, soft, in_host).iter(url):
        first = last - len(term) + 1
        if (first and url[first - 1].isalnum()) or url[last + 1 : last + 2].isalnum():
            continue
        if kind == "strict":
            n_strict += 1
        elif kind == "soft" or last < host_end:
            softs.add(term)
    return n_strict, len(softs)


def fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule (text, verdict) that fits; ``rules`` has (path, verdict) by host."""
    labels = host.split(".")
    hosts = [".".join(labels[k:]) for k in range(len(labels))]
    fits = [(h + p, verdict) for h in hosts for p, verdict in rules.get(h, ()) if path.startswith(p)]
    return max(fits, key=lambda x: len(x[0]), default=None)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule] = (), strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT, in_host: tuple[str, ...] = HOST_TERMS,
) -> DataFrame:
    """``pages`` (url) with host, path, rule, verdict (allow or block), strict_hits and soft_hits.

    rule is the host and path of the rule that decided, or null. A null URL is
    allowed unless a rule says otherwise. Columns of ``pages`` with one of
    these names are replaced.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append((rule.path, rule.verdict))

    @F.arrow_udf("struct<rule: string, verdict: string, strict_hits: int, soft_hits: int>")
    def judge(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        out = []
        for url, host, path in zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist()):
            n_strict, n_soft = vocabulary_hits(url or "", strict, soft, in_host)
            rule, verdict = fitting_rule(host, path, by_host) or (
                None, "block" if n_strict or n_soft >= soft_limit else "allow")
            out.append({"rule": rule, "verdict": verdict, "strict_hits": n_strict, "soft_hits": n_soft})
        return pa.array(out, pa.struct([("rule", pa.string()), ("verdict", pa.string()),
                                        ("strict_hits", pa.int32()), ("soft_hits", pa.int32())]))

    host, path = host_and_path(F.col("url"))
    out = pages.withColumns({"host": host, "path": path})
    out = out.withColumn("rule", judge("url", "host", "path"))
    return out.withColumns({
        "rule": F.col("rule.rule"), "verdict": F.col("rule.verdict"),
        "strict_hits": F.col("rule.strict_hits"), "soft_hits": F.col("rule.soft_hits"),
    })
