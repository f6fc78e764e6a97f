"""Token ids of whole texts by a ``tokenizers`` vocabulary file.

The tokenizers library takes several microseconds for each piece of text, and
most pieces of a corpus repeat. For vocabularies that split texts by the usual
word pattern and drop white space, a task finds the pieces with array
operations, has the library encode each distinct piece once, and puts the ids
of a text together from those. Any other vocabulary encodes whole texts.
"""

from __future__ import annotations

import json
import os

import numpy as np

from candlestack.llm.text import SpanHasher, Texts

# The split pattern whose pieces the array operations below reproduce.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"

# A worker process remembers pieces in a table of this many slots; a piece that
# falls into a taken slot replaces the older one.
_SLOTS = 1 << 21
_MOST_IDS = 1 << 24
_CHUNK = 500

# Kinds of bytes: separators, letters, digits, other ASCII, and bytes whose words are encoded whole.
_GAP, _LETTER, _DIGIT, _SIGN, _ODD = range(5)
_KIND = np.full(256, _ODD, np.uint8)
_KIND[0x21:0x7F] = _SIGN
_KIND[[0x20, 0x09, 0x0A, 0x0D]] = _GAP
_KIND[0x30:0x3A] = _DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _LETTER
_KIND[ord("'")] = _ODD
_LATIN = 0xC3  # leads the accented Latin letters U+00C0 to U+00FF and the signs U+00D7 and U+00F7

_loaded: dict[int, TextEncoder] = {}


def encoder(vocabulary: str) -> TextEncoder:
    """The encoder for a vocabulary file's content, kept for a worker's later tasks."""
    key = hash(vocabulary)
    if key not in _loaded:
        _loaded[key] = TextEncoder(vocabulary)
    return _loaded[key]


class TextEncoder:
    """Encodes texts without adding special tokens; an empty text has no ids."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._whole = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self._special = [t["content"].lower().encode() for t in spec.get("added_tokens", [])]
        self._pieces = None
        if (
            (steps[0].get("pattern") or {}).get("Regex") == _PATTERN
            and (steps[0].get("behavior"), steps[0].get("invert")) == ("Removed", True)
            and spec["model"].get("end_of_word_suffix") == _WORD_END
        ):
            self._pieces = Tokenizer.from_str(vocabulary)
            self._pieces.normalizer = normalizers.Lowercase()
            self._pieces.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
            self._ends = np.zeros(max(spec["model"]["vocab"].values()) + len(self._special) + 1, bool)
            self._ends[[i for t, i in spec["model"]["vocab"].items() if t.endswith(_WORD_END)]] = True
            self._forget()

    def _forget(self) -> None:
        self._key = np.zeros(_SLOTS, np.uint64)
        self._first = np.zeros(_SLOTS, np.int32)
        self._size = np.zeros(_SLOTS, np.int32)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the bounds of each text's."""
        lower = texts.lower()
        raw = lower.data.tobytes() if self._special else b""
        if self._pieces is None or any(s in raw for s in self._special):
            return _joined([e.ids for e in self._whole.encode_batch_fast([texts.one(i).decode("utf-8", "replace") for i in range(len(texts))], add_special_tokens=False)])
        start, end, odd = _find_pieces(lower)
        key = SpanHasher(lower.data)(start, end) | np.uint64(1)
        if self._used > _MOST_IDS:
            self._forget()
        slot = (key >> np.uint64(20)).astype(np.int64) & (_SLOTS - 1)
        first, size = self._first[slot].astype(np.int64), self._size[slot].astype(np.int64)
        missing = np.flatnonzero(self._key[slot] != key)
        if len(missing):
            _, at, which = np.unique(key[missing], return_index=True, return_inverse=True)
            new = missing[at]
            new_first, new_size = self._learn(lower, start[new], end[new], odd[new])
            first[missing], size[missing] = new_first[which], new_size[which]
            self._key[slot[new]], self._first[slot[new]], self._size[slot[new]] = key[new], new_first, new_size
        last = np.cumsum(size)
        total = int(last[-1]) if len(last) else 0
        ids = self._ids[np.repeat(first - (last - size), size) + np.arange(total)]
        return ids, np.concatenate([[0], last])[np.searchsorted(start, texts.bounds)].astype(np.int64)

    def _learn(self, texts: Texts, start: np.ndarray, end: np.ndarray, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct pieces; where their ids begin in the memory, and how many."""
        first, size = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        raw = texts.data.tobytes()
        strings = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist())]
        plain, rest = np.flatnonzero(~odd), np.flatnonzero(odd)
        chunks = [plain[i : i + _CHUNK] for i in range(0, len(plain), _CHUNK)]
        for at, e in zip(chunks, self._pieces.encode_batch_fast([" ".join(strings[i] for i in at) for at in chunks], add_special_tokens=False)):
            ids = np.array(e.ids, np.uint32)
            ends = np.flatnonzero(self._ends[ids]) + 1
            size[at] = np.diff(ends, prepend=0)
            first[at] = self._keep(ids) + ends - size[at]
        ids, bounds = _joined([e.ids for e in self._whole.encode_batch_fast([strings[i] for i in rest], add_special_tokens=False)])
        size[rest] = np.diff(bounds)
        first[rest] = self._keep(ids) + bounds[:-1]
        return first, size

    def _keep(self, ids: np.ndarray) -> int:
        at = self._used
        if at + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(len(self._ids) + len(ids), np.uint32)])
        self._ids[at : at + len(ids)] = ids
        self._used = at + len(ids)
        return at


def _find_pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and oddness of the parts that are encoded on their own: runs of
    letters, single digits, runs of other ASCII signs, and whole words that hold
    an apostrophe or a character beyond the Latin letters of U+00FF."""
    data = texts.data
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none.astype(bool)
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == _LATIN)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    solid = kind != _GAP
    row_start = np.zeros(len(data) + 1, bool)
    row_start[texts.bounds] = True
    row_start = row_start[:-1]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | row_start[1:]
    word = np.flatnonzero(opens)
    if not len(word):
        return word, word, word.astype(bool)
    odd_word = np.maximum.reduceat(kind, word) == _ODD
    inner = solid.copy()
    inner[0] = False
    inner[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    inner = np.flatnonzero(inner & ~opens)
    if odd_word.any():
        inner = inner[~odd_word[np.searchsorted(word, inner, "right") - 1]]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | row_start[1:]
    start = np.sort(np.concatenate([word, inner]))
    end = np.sort(np.concatenate([np.flatnonzero(closes) + 1, inner]))
    return start, end, odd_word[np.searchsorted(word, start, "right") - 1] if odd_word.any() else np.zeros(len(start), bool)


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.zeros(len(lists) + 1, np.int64)
    np.cumsum([len(x) for x in lists], out=bounds[1:])
    return np.fromiter((i for x in lists for i in x), np.uint32, int(bounds[-1])), bounds
