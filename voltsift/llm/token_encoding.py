"""Encoding whole texts with a tokenizer file, each distinct word once where the tokenizer allows it."""

from __future__ import annotations

import json
import os
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words kept in each of the two generations of a worker's table (about 250 bytes a word).
WORDS_KEPT = 200_000
# A capital before a combining mark, or before a character of a kind unknown to this expression's Unicode version.
MARKED_CAPITAL = r"[A-Z][^\x00-\x7F\pL\pN\pP\pS\pZ]"

# Steps of tokenizers that drop white space and treat every word by itself: normalisers, first splits, later ones.
WORD_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"},
                    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}]
WORD_SPLITS = [{"type": "WhitespaceSplit"},
               {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
                   "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}}]
PIECE_SPLITS = [{"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]


def _steps(part, kind: str) -> list[dict]:
    """The settings of each step of a tokenizer's normaliser or splitter."""
    if part is None:
        return []
    settings = json.loads(part.__getstate__())
    return settings.get(kind, [settings])


def drops_white_space(tokenizer) -> bool:
    """Whether the ids of a text are known to be those of its words, one after another."""
    splits = _steps(tokenizer.pre_tokenizer, "pretokenizers")
    return (bool(splits) and splits[0] in WORD_SPLITS and all(x in PIECE_SPLITS for x in splits[1:])
            and all(x in WORD_NORMALIZERS for x in _steps(tokenizer.normalizer, "normalizers"))
            and all(len(t.content.split()) == 1 for t in tokenizer.get_added_tokens_decoder().values()))


class WordEncoder:
    """Token ids of whole texts.

    Most tokenizers get each text as it is. One that drops white space never
    forms a token or a normalised character across it, so the ids of a text are
    those of its words, one after another. Then each distinct word is encoded once and its ids are reused while
    the word stays in use: when a generation is full it becomes the old one,
    and words that are not looked up before the next change are forgotten.
    If the tokenizer lower-cases, words that differ in A-Z alone are one word,
    except in texts where a capital carries a combining mark: the tokenizer may
    compose the two before it lower-cases, and some marks (as in J and caron)
    compose with the small letter only.
    """

    def __init__(self, tokenizer_path: str, words_kept: int = WORDS_KEPT):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        # A tokenizer file may ask for texts to be cut or filled up to a length.
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = drops_white_space(self.tokenizer)
        normalizer = self.tokenizer.normalizer
        self.folds_case = (normalizer is not None
                           and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase)
        # Added tokens are found before lower-casing, so no other spelling may become one.
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = pc.ascii_lower(pa.array(added, pa.string())).to_pylist()
        self.words_kept = words_kept
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _coded(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct `words` as little-endian 32-bit integers."""
        found = list(map(self.young.get, words))
        missing = [i for i, x in enumerate(found) if x is None]
        if not missing:
            return found
        if len(self.young) + len(missing) > self.words_kept:
            self.old, self.young = self.young, {}
        unknown = []
        for i in missing:
            x = self.old.get(words[i])
            if x is None:
                unknown.append(i)
            else:
                found[i] = self.young[words[i]] = x
        for i, e in zip(unknown, self.tokenizer.encode_batch_fast([words[i] for i in unknown],
                                                                  add_special_tokens=False)):
            found[i] = self.young[words[i]] = array("I", e.ids).tobytes()
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and how many belong to each text (null counts as empty)."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts.to_pylist(),
                                                                                      add_special_tokens=False)]
            return np.concatenate([np.zeros(0, "<u4"), *found]), np.array([len(x) for x in found], np.int64)
        if self.folds_case:
            lower = pc.ascii_lower(texts)
            if not any(pc.any(pc.match_substring(lower, t)).as_py() for t in self.added):
                marked = pc.match_substring_regex(texts, MARKED_CAPITAL)
                texts = pc.if_else(marked, texts, lower) if pc.any(marked).as_py() else lower
        words = pc.ascii_split_whitespace(texts)
        ends = words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
        distinct = words.flatten().dictionary_encode()
        coded = self._coded(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        starts, ids = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(coded), "<u4")
        where = distinct.indices.to_numpy()
        size = sizes[where]
        total = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(total[-1]) + np.repeat(starts[where] - total[:-1], size)
        return ids[at], np.diff(total[ends])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The worker process's encoder; its table of words outlives a task."""
    return WordEncoder(tokenizer_path)
