"""Token ids of whole texts from a tokenizer file, for Arrow text columns.

Many tokenizers never form a token across white space. For those (found by
comparing a probe text with its words) each distinct word is encoded once and
its ids are kept, which gives the same ids as encoding whole texts, several
times faster. If it also ignores case and splits marks from the end of a word,
words that differ only in those are encoded once. Words are looked up by 64-bit
hashes, so that a worker can keep very many. Any other tokenizer encodes whole
texts.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchform.llm.words import flat_bytes, span_hashes

_MARKS = ".,;:!?%&*$#)"
_PROBE = ["Don't", "2nd,", "x", "(A)", "É", "--", "'s", "s'", "a.b", "#1!", "…", "ß"]
MAX_WORDS = 1_200_000  # about 40 MB


class TextEncoder:
    """Encodes texts without added special tokens, truncation or padding."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = self._splits_at_space()
        self.by_stem = self.by_word and self._splits_marks()
        self.model = self.tokenizer.model
        plain = ["a", "the", "straw", "ingerenth", "xqzv", "internationalisation", "s", "re", "don"]
        self.by_model = self.by_word and self._ids(plain) == [[t.id for t in self.model.tokenize(w)] for w in plain]
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _splits_at_space(self) -> bool:
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content for t in added]
        if any(t.lstrip or t.rstrip or t.single_word or len(t.content.split()) != 1 for t in added):
            return False
        apart = sum(self._ids(_PROBE), [])
        return all(self._ids([gap + gap.join(_PROBE) + gap])[0] == apart for gap in (" ", "\n", "\t ", "\r\n", "  "))

    def _splits_marks(self) -> bool:
        tails = [*_MARKS, "...", "?!", "%%%", "&*#"]
        stems = ["Don't", "2nd", "x", "É", "Straße", "a.b", "s'9", "THE", "Word"]
        apart = [first + last for first in self._ids([s.lower() if s.isascii() else s for s in stems])
                 for last in self._ids(tails)]
        return self._ids([stem + tail for stem in stems for tail in tails]) == apart

    def _units(self, texts: pa.Array) -> pa.Array:
        """Lists of the parts that are encoded one by one."""
        if self.by_stem:
            lower = pc.ascii_lower(texts)
            # lower case must not turn ordinary text into an added token
            if not any(pc.any(pc.match_substring(lower, t)).as_py() for t in self.added):
                texts = lower
            texts = pc.replace_substring_regex(texts, rf"([\pL\pN])([{re.escape(_MARKS)}]+)(\s|$)", r"\1 \2\3")
        return pc.ascii_split_whitespace(texts)

    def _forget(self) -> None:
        # sorted hashes of the known words, and the code of each
        self.hashes, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.pool, self.first = array("I"), array("I", [0])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """A code for each of the distinct ``words``; word c has ids pool[first[c]:first[c + 1]]."""
        data, bounds = flat_bytes(words)
        hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), bounds[:-1], bounds[1:])
        if len(self.hashes) + len(words) > MAX_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(words), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        codes = np.zeros(len(words), np.int64)
        codes[known] = self.codes[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            new = new[np.argsort(hashes[new])]
            codes[new] = len(self.hashes) + np.arange(len(new))
            self._encode_new(words.take(pa.array(new)).to_pylist())
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.codes = np.insert(self.codes, at[new], codes[new].astype(np.uint32))
        return codes

    def _encode_new(self, words: list[str]) -> None:
        # plain lower-case words need none of the steps before the model
        plain = [self.by_model and w.isascii() and w.isalpha() and w.islower() for w in words]
        rest = iter(self._ids([w for w, p in zip(words, plain) if not p]))
        for word, p in zip(words, plain):
            self.pool.extend([t.id for t in self.model.tokenize(word)] if p else next(rest))
            self.first.append(len(self.pool))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the position where each text begins."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = self._ids(texts.to_pylist())
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))
            return ids, np.concatenate([[0], np.cumsum(sizes)])
        split = self._units(texts)
        words = split.flatten().dictionary_encode()
        codes = self._learn(words.dictionary)[words.indices.to_numpy()]
        first = np.frombuffer(self.first, np.uint32)
        begin, sizes = first[codes].astype(np.int64), (first[codes + 1] - first[codes]).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(begin - ends[:-1], sizes) + np.arange(ends[-1])
        ids = np.frombuffer(self.pool, np.uint32)[at] if len(self.pool) else np.zeros(0, np.uint32)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        return ids, ends[bounds]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file; one per Python worker, so that tasks share its words."""
    return TextEncoder(path)
