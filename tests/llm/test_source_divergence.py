"""Distances between sources and their marking terms against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from matchform.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, term string, value int"


def _rows():
    rng = random.Random(9)
    words = [*(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)), "É", "été", "A-b", "x y", "中文"]
    rows = [(k, " ".join(rng.choices(words[: rng.choice([10, 65])], k=rng.randint(0, 40))), rng.choice(["en", "en", "fr", None]),
             rng.choice(["a", "a", "b", "ç", None]), "t", 1) for k in range(200)]
    return [*rows, (300, None, "en", "silent", "t", 1), (301, "12 !!", "de", "only", "t", 1), (302, "Same same SAME", "en", "a", "t", 1)]


def test_against_plain_counting(spark):
    rows, counts, docs = _rows(), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    want = []
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= 5]
        sources = {s: [c[t] for t in kept] for (own, s), c in counts.items() if own == lang}

        def shares(column):
            return [1 + 10**9 * (n + 5) // (sum(column) + 5 * len(kept)) for n in column]

        whole = shares([sum(x) for x in zip(*sources.values())])
        for source, column in sources.items():
            own = shares(column)
            far = [(-sum(abs(p - q) for p, q in zip(own, shares(c))), s) for s, c in sources.items() if s != source]
            marks = [(q - p, t) for p, q, n, t in zip(own, whole, column, kept) if n and p > q]
            for part, items in (("pair", sorted(far)), ("term", sorted(marks)[:7])):
                want += [(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(items)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in source_divergence.audit(table, min_docs=5, top_terms=7).collect()]
    assert sorted(got) == sorted(want) and len(want) > 60
    assert source_divergence.audit(table.filter("false")).count() == 0


def test_run_distance():
    one, two = source_divergence.column_runs(np.array([[4, 4, 1, 1, 1], [2, 4, 4, 4, 1]]))
    assert source_divergence.run_distance(one, two, np.array([0, 10, 11, 12, 13, 14])) == 20 + 0 + 3 + 3 + 0
