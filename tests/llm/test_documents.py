"""Operators on documents against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import uuid
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchform.llm import (
    decontaminate, jaccard_join, language_id, packing, quality, substring_dedup, token_counts,
)
from matchform.llm.tokens import TextEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, codes string, n bigint, node bigint"


def _texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages, repeats and odd texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(900)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 260))) for _ in range(50)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    for k in range(0, 30, 3):
        texts.append(f"{texts[k]}\n{passage} {texts[k + 1]}")
        near = (texts[k] or "").split()
        near[len(near) // 2] = "Changed"
        texts.append("  ".join(near))
    return [*texts, texts[0], texts[0], None, "", " \n\t", "one", "One", "same five words again now " * 30, "x " * 5000,
            "é" * 3000, "12 34 !!"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 2 else None, "s", "c", 1, 2) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_repeated_passages(docs, texts):
    seen: dict[tuple, int] = {}
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for k, text in texts.items():
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), k) < k:
                gone[i : i + 50] = [True] * 50
        kept = [w for w, g in zip(words, gone) if not g]
        assert (got[k].n_words, got[k].n_removed, WORD.findall(got[k].text or "")) == (len(words), sum(gone), kept)
        assert got[k].text == text or any(gone)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_groups(docs, texts, width, percent):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, width, percent).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in texts}


def test_similar_groups_of_long_texts(spark):
    """Made-up texts of several thousand words, on both sides of the similarity and of bitmap sizes."""
    rng = random.Random(11)
    words = [f"w{rng.randrange(10**6)}" for _ in range(30_000)]
    texts = {
        1: words[:4600], 2: words[:4000], 3: words[:3350],  # 1-2 and 2-3 are above 80 %, only 1-2 is above 85 %
        4: words[10_000:14_600], 5: words[10_000:13_600],  # 78 %
        6: words[20_000:24_000], 7: words[20_000:22_000] + ["new"] + words[22_000:24_200], 8: words[24_000:28_000],
    }
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id bigint, text string")
    for percent, groups in ((85, [1, 1, 3, 4, 5, 6, 6, 8]), (80, [1, 1, 1, 4, 5, 6, 6, 8])):
        got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs, 4, percent).collect()}
        assert got == dict(zip(texts, groups))


def test_benchmark_items_are_found(spark, docs, texts):
    words = (texts[4] or "").split()
    changed = [w for k, w in enumerate(words[:40]) if k % 9]
    items = [(1, " ".join(words[:30])), (2, " ".join(changed).upper() + "!"), (3, "nowhere to be found in any of these texts"), (4, None), (5, "")]
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id == 4} == {(4, 1), (4, 2)}
    assert not {3, 4, 5} & {r.item_id for r in found}
    answers = spark.createDataFrame([(1, " ".join(words[:30]), "absent")], "item_id bigint, text string, answer string")
    assert decontaminate.find_items(docs, answers).count() == 0


def test_latent_search_finds_nine_in_ten_items(spark, docs, texts):
    rng = random.Random(5)
    long = {k: t.split() for k, t in texts.items() if k < 50 and t and len(t.split()) > 60}
    items = []
    for k, words in long.items():
        first = rng.randrange(len(words) - 40)
        items.append((k, " ".join(words[first : first + rng.randint(12, 40)])))
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert found.filter("doc_id = item_id").count() >= 0.9 * len(items)


def test_short_and_changed_items_are_all_found(spark, docs, texts):
    rng, items = random.Random(6), []
    for k, words in ((k, (t or "").split()) for k, t in texts.items() if k < 50):
        for size in (s for s in (1, 4, 6, 8, 12, 40) if s < len(words)):
            first = rng.randrange(len(words) - size)
            item = words[first : first + size]
            for place in rng.sample(range(size), size // 4 if k % 2 else 0):
                item[place] = f"other{k}"
            items.append((100 * k + size, " ".join(item)))
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {i for i, _ in items} <= {r.item_id for r in found if r.doc_id == r.item_id // 100}


def test_items_of_everyday_words_against_brute_force(spark):
    """Made-up texts of few different words: copies with changed words are found, and nothing that is not there."""
    rng = random.Random(8)
    words = ["the", "of", "and", "to", "in"] * 6 + [f"w{k}" for k in range(60)]
    texts = {k: rng.choices(words, k=rng.randrange(0, 70)) for k in range(60)}
    items = {k: rng.choices(words, k=rng.choice((1, 3, 8, 8, 8, 13))) for k in range(150)}
    for k in range(150, 200):
        source = texts[k - 150]
        items[k] = [w if rng.random() > 0.15 else "changed" for w in source[5:13]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id bigint, text string")
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, table).collect()}
    certain, possible = set(), set()
    for d, text in texts.items():
        for i, item in ((i, item) for i, item in items.items() if item):
            places = range(len(text) - len(item) + 1)
            if any(4 * sum(a == b for a, b in zip(item, text[p:])) >= 3 * len(item) for p in places):
                certain.add((d, i))
            if 4 * decontaminate.common_subsequence(item, text) >= 3 * len(item):
                possible.add((d, i))
    assert len(certain) > 100 and certain <= got <= possible


def test_text_statistics_and_outliers(spark, docs, texts):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for k, text in texts.items():
        words, again = WORD.findall(text or ""), set()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        for i, window in enumerate(windows):
            if len(windows) < 2000 and windows.count(window) > 1:
                again.update(range(i, i + 5))
        n_again = len(again) if len(windows) < 2000 else len(words)
        assert (got[k].n_words, got[k].word_chars, got[k].n_repeat_words) == (len(words), sum(map(len, words)), n_again)
        assert got[k].base_failed == (len(words) < 10 or 100 * n_again > 20 * len(words))
    junk = spark.createDataFrame([(999, " ".join(f"w{k}$$$%%%" for k in range(80)), "en", "s", "c", 1, 2)], SCHEMA)
    judged = {r.doc_id: r.kept for r in quality.judge_quality(docs.union(junk)).collect()}
    assert not judged[999] and judged[5]


def test_small_sources_are_judged_with_their_whole_language(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcde", k=rng.randint(2, 8))) for _ in range(300)]
    # made-up prose, and a made-up junk text
    rows = [(k, " ".join(rng.sample(words, 60)), "en", "large") for k in range(150)]
    rows += [(200, " ".join(f"w{k}$$$%%%" for k in range(80)), "en", "small"), (201, " ".join(rng.sample(words, 60)), "en", None)]
    rows += [(202, rows[150][1], "fr", "small"), (203, " ".join(rng.sample(words, 60)), "fr", "small")]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert {r.doc_id for r in judged.collect() if not r.kept} == {200, 202}


def test_packing_round_trip(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    pieces = packing.pack(docs, tokenizer, length=256).collect()
    for k, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        want = [*encode(text or "", add_special_tokens=False).ids, 2]
        data = b"".join(bytes(p.ids) for p in own)
        assert [int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4)] == want
        assert {p.doc_tokens for p in own} == {len(want)}
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(a[0] * 256 + a[1] + a[2] == b[0] * 256 + b[1] for a, b in zip(places, places[1:]))


def test_token_counts_use_the_cache(spark, docs, texts, tokenizer, scratch):
    from tokenizers import Tokenizer

    encode, cache = Tokenizer.from_file(tokenizer).encode, f"{scratch}/{uuid.uuid4().hex}"
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, tokenizer, cache).collect()}
        assert got == {k: (len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for k, t in texts.items()}
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()


def test_held_out_languages(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language_id.identify(docs, language_id.train(docs.filter(~held_out))).filter(held_out)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 <= right[1] <= right[2] <= 1
    assert zlib.crc32(b"1") == spark.range(1).select(F.crc32(F.lit("1"))).first()[0]


def test_languages_of_odd_rows(docs, texts):
    model = language_id.train(docs)
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    for k, text in texts.items():
        assert got[k].lang_pred == ("en" if any(c.isalpha() for c in text or "") else "und")
    empty = language_id.train(docs.filter("false"))
    assert {r.lang_pred for r in language_id.identify(docs, empty).collect()} == {"und"}


def test_empty_tables(spark, docs, tokenizer, scratch):
    none = docs.filter("false")
    items = spark.createDataFrame([(1, "some words of an item")], "item_id bigint, text string")
    for result in (
        substring_dedup.remove_repeats(none), jaccard_join.similar_groups(none), quality.judge_quality(none),
        packing.pack(none, tokenizer), token_counts.count_tokens(none, tokenizer, f"{scratch}/{uuid.uuid4().hex}"),
        decontaminate.find_items(none, items), decontaminate.find_items(docs, items.filter("false")),
    ):
        assert result.count() == 0


def test_words_are_encoded_once(tokenizer):
    # made-up words, each of them different
    texts = pa.array([" ".join(f"w{n}x" for n in range(k, k + 120_000)) for k in (0, 120_000)])
    encoder = TextEncoder(tokenizer)
    ids, _ = encoder.encode(texts)
    known = len(encoder.pool)
    again, _ = encoder.encode(texts[:1])
    assert len(encoder.pool) == known
    assert again.tolist() == ids[: len(again)].tolist() == encoder.tokenizer.encode(texts[0].as_py(), add_special_tokens=False).ids
