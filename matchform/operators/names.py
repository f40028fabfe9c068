"""Team-name reconciliation between fixture pages, league tables and aliases.

Fixture pages spell teams in several ways. The alias list maps known
spellings to canonical names; these operators find spellings with no alias
and suggest the most similar canonical team for each, for a person to review.

The suggestion is exact over all candidates without comparing every name with
every candidate. An inverted index holds every two of the three-character
pieces of each candidate. The candidate most like a name among those that share
its rarest pieces gives a first best score, and that score says how many pieces
or whole tokens any better candidate must share, so looking up a few rare ones
finds all that matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.similarity import (
    lcs_length, name_tokens, occurrence_tagged_chars, ratio, shared_prefix_ratios, token_trigrams,
)
from matchform.operators.ordering import with_ordinal
from matchform.sources.checkpoints import write_shared

LOWEST_INDEXED = 85  # lower scores say too little about shared trigrams
SEED_TRIGRAMS = 2


def alias_scores(aliases: DataFrame) -> DataFrame:
    """Every alias with its canonical team and their similarity score."""
    tokens = aliases.select("Alias", "Team", name_tokens(F.col("Alias")).alias("a"), name_tokens(F.col("Team")).alias("b"))
    # most pairs share nearly all tokens, so little is left to search for a common subsequence
    parts = {name: part.alias(name) for name, part in shared_prefix_ratios(F.col("a"), F.col("b")).items()}
    empty = (F.size("a") == 0) | (F.size("b") == 0)
    found = tokens.select("Alias", "Team", empty.alias("empty"), *parts.values())
    common = F.col("base") + lcs_length(F.col("ra"), F.col("rb"))
    best = F.greatest("r01", "r02", F.when(F.col("total12") == 0, F.lit(0.0)).otherwise(F.lit(2.0) * common / F.col("total12")))
    return found.select("Alias", "Team", F.when(F.col("empty"), F.lit(0)).otherwise(_score(best)).alias("score"))


def distinct_names(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct values found in any of ``columns``, as ``name``."""
    return df.select(F.explode(F.array(*columns)).alias("name")).distinct()


def missing_aliases(fixture_names: DataFrame, table_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Names with no exact alias, per source ('fixture' or 'table'); not merged."""
    known = aliases.select(F.col("Alias").alias("name"))
    fx = fixture_names.join(known, "name", "left_anti").withColumn("source", F.lit("fixture"))
    tb = table_names.join(known, "name", "left_anti").withColumn("source", F.lit("table"))
    return fx.unionByName(tb).select("name", "source")


def _name_parts(df: DataFrame, col: str, prefix: str) -> DataFrame:
    tokens = name_tokens(F.col(col))
    joined = F.array_join(tokens, " ")
    return df.select(
        F.col(col),
        tokens.alias(prefix + "_tokens"),
        joined.alias(prefix + "_s"),
        F.length(joined).alias(prefix + "_len"),
        occurrence_tagged_chars(joined).alias(prefix + "_chars"),
        token_trigrams(tokens).alias(prefix + "_grams"),
    )


def _score(ratio_value: Column) -> Column:
    return F.rint(F.lit(100.0) * ratio_value).cast("int")


def best_matches(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each distinct ``name``, the best ``candidate`` and its score.

    Highest score wins; among equal scores the smallest candidate in
    code-point order. The result equals scoring every pair. Both tables hold
    only names, and are written once, as each is read several times.
    """
    n = write_shared(_name_parts(names.select(F.col("name").alias("n")).distinct(), "n", "n"))
    c = write_shared(_name_parts(candidates.select(F.col("name").alias("cand")).distinct(), "cand", "c"))
    grams = c.select("cand", F.explode("c_grams").alias("gram"))
    known = write_shared(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df")))
    twos = write_shared(c.select("cand", F.array_sort("c_grams").alias("grams")).select("cand", F.explode(_twos("grams")).alias("two")))
    first = write_shared(_scored(_most_alike(_rarest_pairs(n, known, twos), n, c), n, c))
    unlike = n.join(first.filter(F.col("score") >= LOWEST_INDEXED), "n", "left_anti")
    first = write_shared(first.unionByName(_scored(_most_alike(_rarest_pairs(unlike, known, grams), n, c), n, c)))
    floors = write_shared(_best(first).select("n", F.col("score").alias("floor")).join(n, "n"))
    needed = _needed_trigrams(F.col("floor"), F.col("n_len"), F.size("n_tokens"))
    reachable = floors.filter(needed >= 2)
    pairs = _index_pairs(reachable, known, twos, needed).unionByName(_token_pairs(reachable, c)).distinct()
    indexed = _scored(pairs, n, c, floors.select("n", "floor"))
    # names with nothing similar enough for the index
    rest = n.join(reachable.select("n"), "n", "left_anti")
    # candidates that equal the first best one are found again
    found = _best(indexed.unionByName(first.join(reachable.select("n"), "n", "left_semi"))).unionByName(_best(_all_scores(rest, c)))
    return found.select(F.col("n").alias("name"), F.col("cand").alias("suggestion"), "score")


def _best(scored: DataFrame) -> DataFrame:
    order = F.struct((-F.col("score")).alias("neg"), "cand", "score")
    return scored.groupBy("n").agg(F.min(order).alias("m")).select("n", "m.cand", "m.score")


def _twos(grams: str) -> Column:
    """Every two trigrams of the sorted array ``grams`` as one number; numbers that agree by chance only add candidates."""
    return F.flatten(F.transform(grams, lambda a, i: F.transform(
        F.slice(grams, i + 2, F.size(grams)), lambda b: F.xxhash64(a, b))))


def _inner(score: Column) -> Column:
    """The least part of a name that shared tokens make up if ``2 * shared / (shared + name)`` rounds to ``score``."""
    ratio_ = (score - 0.5) / 100
    return ratio_ / (2 - ratio_)


def _needed_trigrams(score: Column, length: Column, tokens: Column) -> Column:
    """The fewest trigrams of a name that a candidate has whose common subsequence with it gives ``score``.

    A name has as many trigrams as its tokens have characters. Of two strings
    with a common subsequence, each character that only the name has is in
    three of its trigrams at most, and each that only the candidate has stands
    inside two at most. Below 81 the bound says nothing, and 0 is returned.
    """
    r = (score - 0.5) / 100
    own = length - tokens + 1
    # the shortest candidate that can reach the score has the fewest
    changed = own - length * (3 - 2.5 * r) + (2.5 * r - 2) * _inner(score) * length
    return F.when(score >= LOWEST_INDEXED, F.ceil(changed - 1e-9)).otherwise(0)


def _rarest_pairs(n: DataFrame, known: DataFrame, index: DataFrame) -> DataFrame:
    """Each name with the candidates that have its rarest trigrams, by the single ones or by twos as ``index`` has them."""
    by_twos = "two" in index.columns
    grams = n.select("n", F.explode("n_grams").alias("gram")).join(known, "gram")
    rarest = Window.partitionBy("n").orderBy("df", "gram")
    seeds = grams.withColumn("nth", F.row_number().over(rarest)).filter(F.col("nth") <= SEED_TRIGRAMS * (1 + by_twos))
    return _by_twos(seeds, index) if by_twos else seeds.select("n", "gram").join(index, "gram").select("n", "cand").distinct()


def _by_twos(grams: DataFrame, twos: DataFrame) -> DataFrame:
    """Names (n, gram) with the candidates that have two of these trigrams."""
    sets = grams.groupBy("n").agg(F.array_sort(F.collect_list("gram")).alias("grams"))
    return sets.select("n", F.explode(_twos("grams")).alias("two")).join(twos, "two").select("n", "cand").distinct()


def _most_alike(pairs: DataFrame, n: DataFrame, c: DataFrame) -> DataFrame:
    """Of each name's candidates the one with the greatest share of common trigrams; its score is a first best one."""
    both = pairs.join(n.select("n", "n_grams"), "n").join(c.select("cand", "c_grams"), "cand")
    share = F.size(F.array_intersect("n_grams", "c_grams")) / (F.size("n_grams") + F.size("c_grams"))
    return both.groupBy("n").agg(F.max(F.struct(share.alias("share"), "cand")).alias("m")).select("n", "m.cand")


def _index_pairs(floors: DataFrame, known: DataFrame, twos: DataFrame, needed: Column) -> DataFrame:
    """Names with all candidates whose common subsequence with them can reach the name's best score so far.

    A candidate that shares ``needed`` of a name's trigrams has two of its
    rarest ones, taking all but ``needed - 2``. Trigrams that no candidate has
    count as the rarest.
    """
    grams = floors.select("n", needed.alias("needed"), F.size("n_grams").alias("own"), F.explode("n_grams").alias("gram"))
    rarest = Window.partitionBy("n").orderBy("df", "gram")
    ranked = grams.join(known, "gram", "left").withColumn("nth", F.row_number().over(rarest))
    return _by_twos(ranked.filter(F.col("df").isNotNull() & (F.col("nth") <= F.col("own") - F.col("needed") + 2)), twos)


def _token_pairs(floors: DataFrame, c: DataFrame) -> DataFrame:
    """Names with all candidates that can reach the name's best score so far by whole shared tokens.

    These must make up most of the name or most of the candidate. So the rarest
    of them is one that, with all commoner tokens of that side, is long enough.
    """
    tokens = c.select("cand", "c_len", F.explode("c_tokens").alias("tok"))
    df = write_shared(tokens.groupBy("tok").agg(F.count(F.lit(1)).alias("df")))

    def with_tail(rows: DataFrame, key: str) -> DataFrame:
        commoner = Window.partitionBy(key).orderBy(F.col("df").desc(), "tok").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = rows.join(df, "tok", "left").withColumn("df", F.coalesce("df", F.lit(0)))
        return ranked.withColumn("tail", F.sum(F.length("tok") + 1).over(commoner) - 1)

    own = floors.select("n", "n_len", _inner(F.col("floor")).alias("part"), F.explode("n_tokens").alias("tok"))
    of_name = with_tail(own, "n").filter(F.col("tail") >= F.col("part") * F.col("n_len") - 1e-9).select("n", "tok")
    inside = own.join(with_tail(tokens, "cand"), "tok").filter(F.col("tail") >= F.col("part") * F.col("c_len") - 1e-9)
    return of_name.join(tokens, "tok").select("n", "cand").unionByName(inside.select("n", "cand"))


def _scored(pairs: DataFrame, n: DataFrame, c: DataFrame, floors: DataFrame | None = None) -> DataFrame:
    """Exact scores of ``pairs``; with ``floors`` only of those that can reach their name's.

    Two of the three ratios follow from lengths. The third is bounded by the
    characters and by the trigrams that the names share, so the subsequence
    search runs for few pairs.
    """
    sp = pairs.join(n.select("n", "n_tokens", "n_grams", "n_len"), "n").join(c.select("cand", "c_tokens", "c_grams", "c_len"), "cand")
    parts = shared_prefix_ratios(F.col("n_tokens"), F.col("c_tokens"))
    common = F.size(F.array_intersect("n_grams", "c_grams"))
    # of the bound in _needed_trigrams, solved for the common subsequence
    most = F.floor((common - (F.col("n_len") - F.size("n_tokens") + 1) + 3 * F.col("n_len") + 2 * F.col("c_len")) / 5)
    sp = sp.select("n", "cand", F.greatest(parts["r01"], parts["r02"]).alias("r0"), parts["ra"].alias("ra"),
                   parts["rb"].alias("rb"), parts["base"].alias("base"), parts["total12"].alias("total12"), most.alias("most"))

    def r12(common: Column) -> Column:
        return F.when(F.col("total12") == 0, F.lit(0.0)).otherwise(F.lit(2.0) * common / F.col("total12"))

    if floors is not None:
        bound = F.least(F.col("base") + F.least(F.length("ra"), F.length("rb")), F.col("most"))
        sp = sp.join(floors, "n").filter(_score(F.greatest(F.col("r0"), r12(bound))) >= F.col("floor"))
    exact = r12(F.col("base") + lcs_length(F.col("ra"), F.col("rb")))
    return sp.select("n", "cand", _score(F.greatest(F.col("r0"), exact)).alias("score"))


def _all_scores(n: DataFrame, c: DataFrame) -> DataFrame:
    """Scores of every pair that can be the best of a name in ``n``, for names with nothing very similar.

    Candidates that share a token are scored first. One that shares none
    scores the ratio of the sorted token strings, so only lengths that can
    reach the name's best score are paired (an equi-join on length), and of
    those only pairs with enough characters in common are scored.
    """
    empty = (F.size("n_tokens") == 0) | (F.size("c_tokens") == 0)
    n_tok = n.select("n", F.explode("n_tokens").alias("tok"))
    c_tok = c.select("cand", F.explode("c_tokens").alias("tok"))
    shared_pairs = n_tok.join(c_tok, "tok").select("n", "cand").distinct()
    shared_scored = _scored(shared_pairs, n, c)

    best1 = shared_scored.groupBy("n").agg(F.max("score").alias("best1"))
    # the longest candidate, one number read back from an aggregate
    longest = c.agg(F.max("c_len")).first()[0] or 0
    window = n.join(best1, "n", "left").select(
        "n", "n_len", F.coalesce("best1", F.lit(0)).alias("b"), F.lit(longest).alias("max_len")
    )
    b = F.col("b").cast("double")
    la = F.col("n_len").cast("double")
    lo = F.when(b <= 0.5, F.lit(0)).otherwise(F.floor((b - 0.5) * la / (200.5 - b)) - 1)
    hi = F.when(b <= 0.5, F.col("max_len")).otherwise(
        F.least(F.col("max_len"), F.ceil(la * (200.5 - b) / (b - 0.5)) + 1)
    )
    lengths = window.select(
        "n", "b",
        F.explode(F.sequence(F.greatest(lo, F.lit(0)).cast("int"), F.greatest(hi, F.lit(0)).cast("int"))).alias("c_len"),
    )
    other = lengths.join(c, "c_len").join(shared_pairs, ["n", "cand"], "left_anti").join(n, "n")
    total = F.col("n_len") + F.col("c_len")
    common = F.size(F.array_intersect("n_chars", "c_chars"))
    reachable = F.when(total == 0, F.lit(0)).otherwise(_score(F.lit(2.0) * common / total))
    other = other.filter(reachable >= F.col("b"))
    other_scored = other.select(
        "n", "cand",
        F.when(empty, F.lit(0)).otherwise(_score(ratio(F.col("n_s"), F.col("c_s")))).alias("score"),
    )

    return shared_scored.unionByName(other_scored)


def suggest_aliases(missing: DataFrame, table_names: DataFrame) -> DataFrame:
    """Each missing name with its most similar table team and the score."""
    best = best_matches(missing, table_names)
    return missing.join(best, "name", "left").select("name", "source", "suggestion", "score")


def reconcile(suggestions: DataFrame) -> DataFrame:
    """Suggestions numbered for review: score descending, then name, then source."""
    return with_ordinal(suggestions, [F.col("score").desc(), F.col("name").asc(), F.col("source").asc()])


def resolve_aliases(fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fixtures with both spellings mapped to canonical names (null if unknown)."""
    home = aliases.select(F.col("Alias").alias("Home_Team"), F.col("Team").alias("Home_Canonical"))
    away = aliases.select(F.col("Alias").alias("Away_Team"), F.col("Team").alias("Away_Canonical"))
    return fixtures.join(home, "Home_Team", "left").join(away, "Away_Team", "left")
