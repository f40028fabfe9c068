"""Token ids through binary files and back, against the tokenizers library. All texts are made up."""

from __future__ import annotations

import os
import random
import uuid

import numpy as np
import pyarrow as pa
import pytest

from matchform.llm import token_files
from matchform.llm.byte_tokens import piece_encoder
from matchform.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def _odd_texts() -> list[str | None]:
    rng = random.Random(1)
    parts = ["a", "B", "é", "×", "ß", "中", " ", " ", "\n", "\t", "\r", " ", "　", "\u0085", "\x1c", "1", "²", ".", "'",
             "'ll", "<|endoftext|>", "<|", "|>", "\x00", "😀", "ǆ", "The", "word"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    return [*made, None, "", "don't  stop\n\n\n now", "x" * 5000, "long words " * 3000]


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    texts, encoder = _odd_texts(), piece_encoder(tokenizer)
    plain = [t and t.replace("<|endoftext|>", "") for t in texts]
    for group in (texts, plain):
        ids, bounds = encoder.encode(pa.array(group))
        for k, text in enumerate(group):
            want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[bounds[k] : bounds[k + 1]].tolist() == want, text


def test_perfect_hash():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 5000):
        high, low = (rng.integers(0, 1 << 63, n).astype(np.uint64) for _ in "ab")
        high[: n // 2] = 7  # keys may share one of their halves
        found, end = PerfectHash.from_bytes(data := PerfectHash.build(high, low).to_bytes())
        assert end == len(data) and sorted(found.slots(high, low)) == list(range(n))
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([1, 1], np.uint64), np.array([2, 2], np.uint64))


def test_store_round_trip(spark, tokenizer, scratch):
    texts, encode = _odd_texts()[-400:], piece_encoder(tokenizer).tokenizer.encode
    rows = [(k, t, 0, "x") for k, t in enumerate(texts)] + [(5, "again", 0, "x"), (5, "again", 0, "x"), (None, "no id", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, copy int, path string").repartition(5)
    folder = f"{scratch}/{uuid.uuid4().hex}"
    token_files.write_store(docs, tokenizer, folder)
    # ids of rows 1 to n and, for the one that repeats, which of its documents
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1]))
    keys = [(r[0], sum(o[0] == r[0] for o in order[:k])) for k, r in enumerate(order)]
    asked = spark.createDataFrame([*keys, (99_999, 0), (5, 3)], "doc_id bigint, copy int")
    got = {(r.doc_id, r.copy): r for r in token_files.read_documents(token_files.find_documents(asked, folder)).collect()}
    assert set(got) == set(keys)
    at = 0
    for key, row in zip(keys, order):
        want = [*encode(row[1] or "", add_special_tokens=False).ids, 2]
        assert (got[key].start, got[key].size, np.frombuffer(got[key].ids, "<u4").tolist()) == (at, len(want), want)
        at += len(want)


def test_empty_store(spark, tokenizer, scratch):
    folder, none = f"{scratch}/{uuid.uuid4().hex}", spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_store(none, tokenizer, folder)
    keys = spark.createDataFrame([(1,)], "doc_id bigint")
    assert token_files.read_documents(token_files.find_documents(keys, folder)).count() == 0
