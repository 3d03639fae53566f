"""Token ids of whole texts, each distinct word of a batch encoded once.

Words repeat so often that encoding a batch's distinct words and copying their
ids into place costs a fraction of encoding the running text. White space that
follows another character always begins a new piece of both vocabularies, so a
text cut there gives the same ids as the whole text.
"""

from __future__ import annotations

import base64
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies cut a text into pieces that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END_OF_WORD = "</w>"
MARK = "\x00"


@lru_cache(maxsize=4)
def rank_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its id on each line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies spell printable Latin-1 bytes as themselves and the
    others, in order, as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _json_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a tokenizer file; an end-of-word suffix becomes MARK."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec["added_tokens"]}
    byte = _byte_of_character()
    ranks = {}
    for token, rank in spec["model"]["vocab"].items():
        if token not in special:
            stem = token.removesuffix(END_OF_WORD) if spec["model"]["end_of_word_suffix"] else token
            ranks[bytes(byte[c] for c in stem) + MARK.encode() * (stem != token)] = rank
    return ranks


def _contiguous(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray, rows: np.ndarray):
    """Concatenate the ids of every word; returns them and the offset of each row."""
    counts = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])
    return flat[at], ends[rows]


def _line(words: pa.Array) -> str:
    """All words in one text, each after a space."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return " " * (len(words) > 0) + (pc.binary_join(whole, " ")[0].as_py() or "")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct space-separated words, the word number of every occurrence, and
    the first occurrence of every row (one more entry at the end)."""
    words = pc.split_pattern(pc.fill_null(texts, ""), " ")
    coded = words.flatten().dictionary_encode()
    rows = words.offsets.to_numpy()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), rows - rows[0]


def _layout(boundaries: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    ends = np.concatenate([boundaries[1:], [total]])
    return boundaries, ends - boundaries


class ByteVocabulary:
    """A byte-level BPE tokenizer file; gives the ids of the ``tokenizers``
    library with special tokens read as ordinary text."""

    def __init__(self, path: str) -> None:
        ranks = _json_ranks(path)
        self.encoding = _contiguous(ranks, SPLIT_PATTERN)
        self.size = max(ranks.values()) + 1
        self.opens = np.zeros(self.size, bool)
        self.opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text begins and ends."""
        distinct, codes, rows = _words(texts)
        trimmed = pc.and_(pc.equal(pc.utf8_rtrim_whitespace(distinct), distinct), pc.greater(pc.binary_length(distinct), 0))
        loose = ~trimmed.to_numpy(zero_copy_only=False)
        ids = np.array(self.encoding.encode_ordinary(_line(distinct.filter(trimmed))), np.uint32)
        starts, lengths = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        starts[~loose], lengths[~loose] = _layout(np.flatnonzero(self.opens[ids]), len(ids))

        # Texts with white space before a space are encoded as a whole, as is the
        # first word of each text, which no space precedes.
        ends_word = np.zeros(len(codes), bool)
        ends_word[rows[1:] - 1] = True
        broken = np.unique(np.searchsorted(rows, np.flatnonzero(loose[codes] & ~ends_word), side="right") - 1)
        final_loose = np.flatnonzero(loose[codes] & ends_word)
        extra, codes = [], codes.astype(np.int64)

        def add(text: str) -> int:
            extra.append(self.encoding.encode_ordinary(text))
            return len(distinct) + len(extra) - 1

        known: dict[int, int] = {}
        for i in final_loose:
            known.setdefault(codes[i], add(" " + distinct[int(codes[i])].as_py()) if codes[i] not in known else 0)
        first = distinct.take(pa.array(codes[rows[:-1]])).to_pylist()
        codes[final_loose] = [known[codes[i]] for i in final_loose]
        empty = add("")
        codes[rows[:-1]] = [add(w) for w in first]
        for row in broken:
            codes[rows[row] : rows[row + 1]] = empty
            codes[rows[row]] = add(texts[int(row)].as_py())

        more = np.array([len(x) for x in extra], np.int64)
        starts = np.concatenate([starts, len(ids) + np.cumsum(more) - more])
        flat = np.concatenate([ids, np.array([i for x in extra for i in x], np.uint32)])
        return _gathered(flat, starts, np.concatenate([lengths, more]), codes, rows)


class WordVocabulary:
    """A BPE tokenizer file with end-of-word tokens, which lower-cases and drops
    white space; gives the ids of the ``tokenizers`` library with special tokens
    read as ordinary text.

    A word's end is marked with a zero byte, so the merges of the file become
    plain byte merges. Words beyond Latin letters, or with control characters,
    go to the ``tokenizers`` library itself.
    """

    PLAIN = r"^[\t-\r\x{20}-\x{7e}\x{a0}-\x{24f}]*$"

    def __init__(self, path: str) -> None:
        ranks = _json_ranks(path)
        self.encoding = _contiguous(ranks, r"[^\x00\s]+\x00| ")
        self.space = ranks[b" "]
        self.size = max(ranks.values()) + 1
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True

    def _distinct(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(distinct, self.PLAIN).to_numpy(zero_copy_only=False)
        starts, lengths = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        line = _line(distinct.filter(pa.array(plain))).lower()
        ids = np.array(self.encoding.encode_ordinary(WORD_PIECES.sub(r"\g<0>" + MARK, line)), np.uint32)
        begins, counts = _layout(np.flatnonzero(ids == self.space), len(ids))
        starts[plain], lengths[plain] = begins + 1, counts - 1
        others = distinct.filter(pa.array(~plain)).to_pylist()
        if others:
            found = [x.ids for x in self.library.encode_batch(others, add_special_tokens=False)]
            more = np.array([len(x) for x in found], np.int64)
            starts[~plain], lengths[~plain] = len(ids) + np.cumsum(more) - more, more
            ids = np.concatenate([ids, np.array([i for x in found for i in x], np.uint32)])
        return ids, starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text begins and ends."""
        distinct, codes, rows = _words(texts)
        return _gathered(*self._distinct(distinct), codes, rows)

    def count(self, texts: pa.Array) -> np.ndarray:
        """How often each id occurs in the texts."""
        distinct, codes, _ = _words(texts)
        ids, starts, lengths = self._distinct(distinct)
        times = np.bincount(codes, minlength=len(distinct))
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(ids[at], np.repeat(times, lengths), self.size).astype(np.int64)


@lru_cache(maxsize=4)
def vocabulary(path: str) -> ByteVocabulary | WordVocabulary:
    """The vocabulary of a tokenizer file, loaded once in each Python worker."""
    with open(path, encoding="utf-8") as f:
        ends = json.load(f)["model"]["end_of_word_suffix"]
    return WordVocabulary(path) if ends else ByteVocabulary(path)


WHITE = r"[^\S\x1c-\x1f]"
#: White space that follows another character, where a text can be cut.
CUT = re.compile(r"[\S\x1c-\x1f]" + WHITE)
