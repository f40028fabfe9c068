"""Quality rules: fixed limits, then robust multivariate outliers, in Spark SQL functions only.

Each text gets a vector of transformed statistics. For every language and
source the minimum-covariance-determinant estimate of their centre and
covariance is found by concentration steps: keep the share of documents
nearest to the present centre, estimate anew from those, and repeat. Junk that
makes up less than the rest cannot pull such an estimate towards itself.
Documents too far from their group's centre (Mahalanobis distance) are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.sources.checkpoints import write_shared

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: The statistics that are judged, with the standard deviation that counts as no spread at all.
FEATURES = {"word_length": 0.05, "symbol_share": 0.02, "upper_share": 0.03, "dup_line_share": 0.1, "repeat_share": 0.05}
CORE_SHARE = 0.75  # of a group's documents that an estimate rests on
STEPS = 4
#: The covariance of the nearest 75 % of a normal sample in five dimensions, times this, is that of the whole.
CONSISTENCY = 1.41
CUTOFF = 50.0  # squared distance; far beyond the 20.5 that one in a thousand normal vectors exceeds
MIN_GROUP = 100  # documents; smaller groups are judged with their whole language, then with all documents


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by the five-word windows that occur more than once in ``words``."""

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

        def positions(pairs: Column) -> Column:
            def again(x: Column, k: Column) -> Column:
                return x["h"].eqNullSafe(F.get(pairs, k - 1)["h"]) | x["h"].eqNullSafe(F.get(pairs, k + 1)["h"])

            return F.array_sort(F.transform(F.filter(pairs, again), lambda x: x["k"]))

        def total(at: Column) -> Column:
            gaps = F.transform(at, lambda p, k: F.least(F.lit(5), F.coalesce(F.get(at, k + 1) - p, F.lit(5))))
            return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

        repeated = F.size(F.array_distinct(found)) < F.size(found)
        return F.when(repeated, _with(_with(ordered, positions), total)).otherwise(0)

    def windows(hashes: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(hashes) - 5)
        return F.transform(first, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(5)]))

    several = _with(_with(F.transform(words, lambda w: F.xxhash64(w)), windows), covered)
    return F.when(F.size(words) > 5, several).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_upper, n_lines, n_dup_lines, n_repeat_words (null text: all 0)."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("again"))

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))

    def gathered(w: Column, x: Column) -> Column:
        counts = {
            "n_words": w["n"], "word_chars": w["chars"],
            "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
            "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": x["n"], "n_dup_lines": x["dup"], "n_repeat_words": w["again"],
        }
        return F.struct(*[v.cast("bigint").alias(k) for k, v in counts.items()])

    return _with(_with(words, of_words), lambda w: _with(_with(lines, of_lines), lambda x: gathered(w, x)))


def _features() -> dict[str, Column]:
    """The judged vector: shares and the logarithm of the mean word length; texts without words are not judged."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.log(chars / words), "symbol_share": F.col("n_symbols") / chars,
        "upper_share": F.col("n_upper") / chars, "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
    }


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution in the estimate's Cholesky factor."""
    names, solved = list(FEATURES), []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * z
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _factored(moments: DataFrame, scale: float) -> DataFrame:
    """Centre and Cholesky factor per group from sums of the features and their products."""
    names, n = list(FEATURES), F.col("n")
    out = moments.select("cell", *[(F.col(f"s{i}") / n).alias(f"m{i}") for i in range(len(names))], "n",
                         *[f"q{i}{j}" for i in range(len(names)) for j in range(i + 1)])
    for i, name in enumerate(names):
        for j in range(i + 1):
            value = (F.col(f"q{i}{j}") / n - F.col(f"m{i}") * F.col(f"m{j}")) * scale
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            if i == j:  # the floor keeps the factor real where a statistic hardly varies
                value = F.sqrt(F.greatest(value, F.lit(0.0)) + FEATURES[name] ** 2)
            else:
                value = value / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", value)
    return out.select("cell", *[f"m{i}" for i in range(len(names))],
                      *[f"l{i}{j}" for i in range(len(names)) for j in range(i + 1)])


def _sums() -> list[Column]:
    names = list(FEATURES)
    sums = [F.sum(x).alias(f"s{i}") for i, x in enumerate(names)]
    return [F.count(F.lit(1)).alias("n"), *sums, *[
        F.sum(F.col(x) * F.col(y)).alias(f"q{i}{j}") for i, x in enumerate(names) for j, y in enumerate(names[: i + 1])]]


def _start(rows: DataFrame) -> DataFrame:
    """A first estimate per group: medians as the centre, quartile ranges as uncorrelated spreads."""
    names = list(FEATURES)
    quartiles = rows.groupBy("cell").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in names])
    spread = {f"l{i}{j}": F.sqrt(((F.col(x)[2] - F.col(x)[0]) / 1.349) ** 2 + FEATURES[x] ** 2) if i == j else F.lit(0.0)
              for i, x in enumerate(names) for j in range(i + 1)}
    return quartiles.select("cell", *[F.col(x)[1].alias(f"m{i}") for i, x in enumerate(names)],
                            *[v.alias(k) for k, v in spread.items()])


def _concentrate(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """The next estimate, from the nearest documents of each group.

    Distances are put into narrow steps, and sums are taken per step, so no
    group has to be sorted or gathered.
    """
    step = F.floor(F.log1p(_distance()) * 50)
    steps = rows.join(estimate, "cell").groupBy("cell", step.alias("step")).agg(*_sums())
    whole, nearer = Window.partitionBy("cell"), Window.partitionBy("cell").orderBy("step")
    before = F.sum("n").over(nearer) - F.col("n")
    core = steps.withColumns({"before": before, "all": F.sum("n").over(whole)}).filter(F.col("before") < CORE_SHARE * F.col("all"))
    sums = [c for c in steps.columns if c not in ("cell", "step")]
    return write_shared(_factored(core.groupBy("cell").agg(*[F.sum(c).alias(c) for c in sums]), CONSISTENCY))


def _cells(stats: DataFrame) -> DataFrame:
    """The group each document is judged with: language and source, or a wider one where those are few.

    members are the groups whose estimates it takes part in: of its own, its
    language's and that of all documents those that any document is judged with.
    """
    language = Window.partitionBy("lang")
    sizes = stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    sizes = write_shared(sizes.withColumns({"n_lang": F.sum("n").over(language), "least": F.min("n").over(language)}))
    nulls = {"ignoreNullFields": "false"}  # a null source is not the whole language
    own = F.when(F.col("n") >= MIN_GROUP, F.to_json(F.struct("lang", "source"), nulls))
    lang = F.when((F.col("n_lang") >= MIN_GROUP) & (F.col("least") < MIN_GROUP), F.to_json(F.struct("lang"), nulls))
    few = sizes.agg(F.coalesce(F.min("n_lang") < MIN_GROUP, F.lit(False)).alias("few"))
    members = F.array_compact(F.array(own, lang, F.when(F.col("few"), F.lit("all"))))
    return write_shared(sizes.crossJoin(F.broadcast(few)).select(
        F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), members[0].alias("cell"), members.alias("members")))


def judge_quality(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): its statistics, base_failed, distance and kept.

    base_failed: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` % of them in repeated five-word windows. Other
    documents are kept unless their squared distance exceeds the cut-off.
    Estimates use the documents that pass the base rules. Null texts count as
    empty; null languages and sources are groups of their own. Other columns
    are ignored.
    """
    found = docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("s"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stats = found.select("doc_id", "lang", "source", "s.*").withColumn("base_failed", failed)
    stats = write_shared(stats.withColumns(_features()))
    cells = _cells(stats.filter("not base_failed"))
    placed = stats.join(cells, F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")), "left")
    good = write_shared(placed.filter("not base_failed").select(F.explode("members").alias("cell"), *FEATURES))
    estimate = write_shared(_start(good))
    for _ in range(STEPS):
        estimate = _concentrate(good, estimate)
    judged = placed.join(estimate, "cell", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= CUTOFF)).alias("kept"), "distance")
