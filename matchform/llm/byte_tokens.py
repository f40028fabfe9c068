"""Token ids of whole texts for byte-level tokenizers, for Arrow text columns.

A byte-level tokenizer with the usual split pattern never forms a token across
certain places: before white space that follows other characters, after a
single line break or tab, and between a letter and an ASCII digit or mark.
Texts are cut there, and each distinct piece is encoded once by the tokenizers
library, which gives the same ids as encoding whole texts. Tokenizers of other
kinds encode whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchform.llm.words import flat_bytes, span_hashes

MAX_PIECES = 2_000_000  # about 80 MB
LONGEST_PIECE = 1000  # bytes; longer ones are told apart by a cryptographic digest
_SPACE, _BREAK, _LETTER, _OTHER, _HIGH = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[128:] = _HIGH
_KIND[[c for c in range(128) if chr(c).isalpha()]] = _LETTER
_KIND[0x20] = _SPACE
_KIND[0x09:0x0E] = _BREAK
_KIND[0x1C:0x20] = _HIGH  # separators, which may count as white space
_KIND_WITHOUT_MARKS = np.where(_KIND == _LETTER, _OTHER, _KIND).astype(np.uint8)
# pairs of kinds, as 8 * first + second, with a cut between them
_CUTS = np.zeros(64, bool)
_CUTS[[8 * first + second for first in (_LETTER, _OTHER, _HIGH) for second in (_SPACE, _BREAK)]] = True
_CUTS[[8 * _LETTER + _OTHER, 8 * _BREAK + _LETTER, 8 * _BREAK + _OTHER]] = True
# bytes before the last one of white space outside ASCII: U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0x9A, 0x80, 0x81]] = True
# one word of Latin letters, perhaps after a space: never split before the tokenizer's model
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD = re.compile(f" ?[{_LATIN}]+")


def piece_starts(data: np.ndarray, offsets: np.ndarray, marks: bool = True) -> np.ndarray:
    """Where the pieces of texts begin; ``offsets`` are the texts' bounds in ``data``.

    Without ``marks``, there are no cuts between letters and marks.
    """
    kind = (_KIND if marks else _KIND_WITHOUT_MARKS)[data]
    if marks:  # U+00C0 to U+00FF are letters but for two signs
        accented = np.flatnonzero(data[:-1] == 0xC3) + 1
        kind[accented[(data[accented] != 0x97) & (data[accented] != 0xB7)]] = _LETTER
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _CUTS[8 * kind[:-1] + kind[1:]]
    # white space that may follow other white space stays with it
    space = np.flatnonzero(cut[:-1] & (kind <= _BREAK))
    space = space[kind[space - 1] == _HIGH]
    cut[space[_WIDE_SPACE[data[np.maximum(space - 2, 0)]] | (data[space - 1] < 0x80)]] = False
    cut[offsets] = True
    # of several white space characters only the last stands alone before a word
    after = np.flatnonzero(cut[1:-1] & (kind[:-1] == _BREAK)) + 1
    after = after[~cut[after - 1]]
    cut[after[~np.isin(after, offsets)]] = False
    cut[-1] = False
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts without added special tokens, truncation or padding."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.added = [t["content"] for t in config.get("added_tokens") or []]
        self.by_piece = self._is_plain(config)
        if self.by_piece:  # how the tokenizer writes the bytes of each character
            letters = [chr(c) for c in range(0x250) if re.match(f"[{_LATIN}]", chr(c))]
            written = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.written = str.maketrans({c: written(c)[0][0] for c in letters} | {" ": written(" a")[0][0][:-1]})
        self._forget()

    @staticmethod
    def _is_plain(config: dict) -> bool:
        """Whether the file describes a byte-level tokenizer whose tokens keep within pieces."""
        split = config.get("pre_tokenizer") or {}
        added = config.get("added_tokens") or []
        return (
            config.get("normalizer") is None and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space") and split.get("use_regex", True)
            and all(t["content"].isascii() and not re.search(r"\s", t["content"]) for t in added)
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        )

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of pieces, sorted
        self.places = np.zeros((0, 2), np.int64)  # where their ids begin in pool, and how many they are
        self.pool = array("I")

    def _ids(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; single words go straight to the model."""
        plain = [bool(_WORD.fullmatch(t)) and t not in self.added for t in texts]
        rest = iter(self.tokenizer.encode_batch_fast(
            [t for t, p in zip(texts, plain) if not p], add_special_tokens=False))
        return [[t.id for t in self.model.tokenize(text.translate(self.written))] if p else next(rest).ids
                for text, p in zip(texts, plain)]

    def _find(self, hashes: np.ndarray, pieces: pa.Array) -> np.ndarray:
        """Places of the ids of ``pieces``, which are distinct; those not known yet are encoded."""
        if len(self.known) + len(hashes) > MAX_PIECES:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, 0)[at] != hashes)
        if len(new):
            found = self._ids(pieces.take(pa.array(new)).to_pylist())
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            places = np.column_stack([len(self.pool) + np.cumsum(sizes) - sizes, sizes])
            self.pool.extend(chain.from_iterable(found))
            order = np.argsort(hashes[new])
            before = at[new][order]
            self.known = np.insert(self.known, before, hashes[new][order])
            self.places = np.insert(self.places, before, places[order], axis=0)
            at = np.searchsorted(self.known, hashes)
        return self.places[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: none), one after another, and the position where each text begins."""
        data, offsets = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if not self.by_piece:
            return self._encode_whole(texts)
        # an added token may hold marks; texts with one are not cut there
        special = any(pc.any(pc.match_substring(texts, t)).as_py() for t in self.added)
        starts = piece_starts(data, offsets, marks=not special)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
        for k in np.flatnonzero(ends - starts > LONGEST_PIECE):  # long pieces could be made to have equal hashes
            digest = hashlib.blake2b(data[starts[k] : ends[k]], digest_size=8).digest()
            hashes[k] = int.from_bytes(digest, "little")
        distinct = pa.array(hashes).dictionary_encode()
        codes = distinct.indices.to_numpy()
        example = np.zeros(len(distinct.dictionary), np.int64)
        example[codes] = np.arange(len(codes))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
        places = self._find(distinct.dictionary.to_numpy(), pieces.take(pa.array(example)))[codes]
        first, sizes = places.T
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(first - bounds[:-1], sizes) + np.arange(bounds[-1])
        return np.frombuffer(self.pool, np.uint32)[at], bounds[np.searchsorted(starts, offsets)]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self.tokenizer.encode_batch_fast([t or ""], add_special_tokens=False)[0].ids for t in texts.to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
        return np.fromiter(chain.from_iterable(found), np.uint32, int(bounds[-1])), bounds


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file; one per Python worker, so that tasks share its pieces."""
    return PieceEncoder(path)
