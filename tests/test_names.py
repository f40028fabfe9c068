"""Token-set similarity and best-match search against a brute-force version."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from matchform.operators import names


def _tokens(s: str) -> list[str]:
    s = "".join(ch for ch in s if ord(ch) < 128)
    s = re.sub(r"[^A-Za-z0-9_]", " ", s).lower()
    return sorted(set(t for t in s.split(" ") if t))


def _lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _ratio(a: str, b: str) -> float:
    return 0.0 if not a and not b else 2.0 * _lcs(a, b) / (len(a) + len(b))


def brute_score(a: str, b: str) -> int:
    ta, tb = _tokens(a), _tokens(b)
    if not ta or not tb:
        return 0
    shared = sorted(set(ta) & set(tb))
    t0 = " ".join(shared)
    t1 = (t0 + " " + " ".join(sorted(set(ta) - set(tb)))).strip()
    t2 = (t0 + " " + " ".join(sorted(set(tb) - set(ta)))).strip()
    return round(100 * max(_ratio(t0, t1), _ratio(t0, t2), _ratio(t1, t2)))


# Invented team names and spellings, including accents, case, punctuation,
# an empty name, a name with no ASCII letters and near-duplicates.
CANDIDATES = ["Birch", "Birch Town", "Alder United", "Cedar Rovers", "Cedar Rangers", "Elm & Fir",
              "Saint Dunley", "St Dunley", "Øster", "Damson City", "City Damson", "Bay Bréwich Villa", "Zed"]
NAMES = ["Birch Town", "Alder Utd", "cedar rover", "Elm and Fir", "", "ØØ", "Dunley", "Damson",
         "Bay Brewich Villa FC", "Xylophone", "Birc", "zed zed", "Rovers Cedar"]


def test_best_matches_exact(spark):
    got = {r.name: (r.suggestion, r.score) for r in names.best_matches(
        spark.createDataFrame([(n,) for n in NAMES], "name string"),
        spark.createDataFrame([(c,) for c in CANDIDATES], "name string"),
    ).collect()}
    for n in NAMES:
        scores = [(brute_score(n, c), c) for c in CANDIDATES]
        best = max(s for s, _ in scores)
        want = min(c for s, c in scores if s == best)
        assert got[n] == (want, best), n


def _misspelt(rng: random.Random, name: str) -> str:
    """A made-up misspelling: letters dropped, added or changed, words dropped or moved."""
    words = name.split()
    if rng.random() < 0.3:
        rng.shuffle(words)
    if rng.random() < 0.2 and len(words) > 1:
        words.pop()
    text = " ".join(words)
    for _ in range(rng.choice([0, 1, 1, 2, 5])):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "x", "e", " "]) + text[at + rng.randrange(2):]
    return text


def test_best_matches_of_misspelt_names(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(1, 9))) for _ in range(40)] + ["united", "city", "town"]
    teams = sorted({" ".join(rng.choices(words, k=rng.choice([1, 2, 2, 3, 3, 14]))) for _ in range(80)})
    asked = sorted({_misspelt(rng, rng.choice(teams)) for _ in range(120)})
    got = {r.name: (r.score, r.suggestion) for r in names.best_matches(
        spark.createDataFrame([(n,) for n in asked], "name string"),
        spark.createDataFrame([(c,) for c in teams], "name string"),
    ).collect()}
    for name in asked:
        score, team = min((-brute_score(name, c), c) for c in teams)
        assert got[name] == (-score, team), name


def test_missing_and_resolve(spark):
    aliases = spark.createDataFrame([("Birch", "Birch"), ("Birch FC", "Birch")], "Alias string, Team string")
    fixture_names = spark.createDataFrame([("Birch FC",), ("Birc",)], "name string")
    table_names = spark.createDataFrame([("Birch",), ("Cedar",)], "name string")
    missing = {(r.source, r.name) for r in names.missing_aliases(fixture_names, table_names, aliases).collect()}
    assert missing == {("fixture", "Birc"), ("table", "Cedar")}
    sug = {r.name: (r.suggestion, r.score) for r in names.suggest_aliases(
        names.missing_aliases(fixture_names, table_names, aliases), table_names).collect()}
    assert sug["Cedar"] == ("Cedar", 100) and sug["Birc"][0] == "Birch"


def test_few_candidates_are_looked_up(spark):
    """A name with a lost letter is compared with few of many invented teams that share parts of their names."""
    heads = ["Ulver", "Garche", "Brom", "Zel", "Quen", "Oak", "Wex", "Thorn", "Marl", "Fal", "Elder", "Carn", "Jor", "Nor", "Pel", "Rad"]
    tails = ["comb", "ster", "bury", "haven", "dorf", "cliffe", "hurst", "by", "gate", "ton", "lund", "well", "moor", "ring", "ham", "wick"]
    teams = spark.createDataFrame([(f"Royal {h}{t} Town",) for h in heads for t in tails], "cand string")
    c = names._name_parts(teams, "cand", "c")
    n = names._name_parts(teams.selectExpr("substring(cand, 1, length(cand) - 1) n"), "n", "n").withColumn("floor", F.lit(97))
    known = c.select(F.explode("c_grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    twos = c.select("cand", F.array_sort("c_grams").alias("grams")).select("cand", F.explode(names._twos("grams")).alias("two"))
    needed = names._needed_trigrams(F.col("floor"), F.col("n_len"), F.size("n_tokens"))
    pairs = names._index_pairs(n, known, twos, needed).union(names._token_pairs(n, c)).distinct()
    assert pairs.filter("startswith(cand, n)").count() == 256
    assert pairs.count() < 256 * 30


def test_alias_scores_search_only_what_is_not_shared(spark):
    rows = [("Upper Calwick Utd", "Upper Calwick United"), ("Łowwell City", "Lowwell City"), ("", "Éé"), ("B A", "a b"), ("Kings Town FC", "Kings Town")]
    scores = names.alias_scores(spark.createDataFrame(rows, "Alias string, Team string"))
    assert {(r.Alias, r.Team): r.score for r in scores.collect()} == {(a, b): brute_score(a, b) for a, b in rows}
    assert scores._jdf.queryExecution().optimizedPlan().toString().count("levenshtein(") == 1
