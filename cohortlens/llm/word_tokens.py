"""Token ids of whole texts, encoding each distinct word only once per task."""

from __future__ import annotations

import functools
import os
import re
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Texts are cut in front of white space that follows anything else, and between a
# letter and punctuation, apostrophes and signs that can end a special token left out.  No pre-tokenisation pattern of the
# supported vocabularies joins what stands on both sides of such a cut, so texts
# encode to the same ids piece by piece.
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_STOP = np.isin(np.arange(256), list(b",.:;!?\"#$%&()*+-/=@"))
_CUT = np.isin(np.arange(256), list(b" \t\n\r"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
# The byte before the last one in every white-space character beyond ASCII.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def _pieces(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where each word, with one white space before it, and each run of punctuation starts."""
    first = _CUT[data]
    at = np.flatnonzero(first[2:]) + 2
    last = data[at - 1]
    first[:] = False
    first[at[~(_SPACE[last] | ((last >= 0x80) & _WIDE_SPACE[data[at - 2]]))]] = True
    first[1:] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    first[text_starts] = True
    return np.flatnonzero(first)


class _Numbers(dict):
    """Numbers words in the order in which they first appear."""

    def __init__(self, known: list[bytes]):
        super().__init__(zip(known, range(len(known))))
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


# A word that every supported pattern keeps whole: letters up to U+00FF, with or without a blank before them.
_WHOLE = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
# How the bytes of such words are written in the vocabulary; line feeds, which part them here, stay.
_SPELLED = np.arange(256, dtype="<u2")
for _c in " " + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100)))):
    _SPELLED[list(_c.encode())] = list(map(ord, ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(_c)[0][0]))
# Where a vocabulary knows neither capitals nor kinds of white space, texts are made alike first.
_ALIKE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\r", b"abcdefghijklmnopqrstuvwxyz   ")
_PROBES = ["word", " Word", " \u00c9t\u00e9", "stra\u00dfe", " ANOTHER"]


class WordEncoder:
    """Encode texts as the tokenizer in ``path`` does without adding special tokens.

    Words already encoded are kept until they take about ``most_bytes``, counting
    ``ENTRY_BYTES`` for each besides its text, so memory stays flat on texts that
    have no spaces or never repeat a word.  Then those met most often stay.
    """

    ENTRY_BYTES = 200

    def __init__(self, path: str, most_bytes: int = 64 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.most_bytes = most_bytes
        self.alike = self._full("A\nB") == self._full("a b") and self._full(" a") == self._full("a")
        self.fast = self._whole([w.encode() for w in _PROBES]) == [self._full(w) for w in _PROBES]
        self.kept_bytes = 0
        self.numbers = _Numbers([])
        self.ids = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int32)  # of each word's ids, after a 0
        self.met = np.zeros(0, dtype=np.int64)  # in how many batches of texts

    def _kept(self) -> pa.ListArray:
        """The ids of each word."""
        return pa.ListArray.from_arrays(pa.array(self.ends), pa.array(self.ids))

    def _make_room(self) -> None:
        """Forget the words met least often, until half of the room is free."""
        words = list(self.numbers)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + self.ENTRY_BYTES
        often = np.argsort(-self.met, kind="stable")
        stay = np.sort(often[np.cumsum(sizes[often]) <= self.most_bytes // 2])
        kept = self._kept().take(pa.array(stay))
        self.ids, self.ends = np.array(kept.flatten()), np.array(kept.offsets)
        self.met = self.met[stay] // 2  # what was common long ago makes way
        self.numbers = _Numbers([words[i] for i in stay.tolist()])
        self.kept_bytes = int(sizes[stay].sum())

    def _full(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _whole(self, words: list[bytes]) -> list[list[int]]:
        """Ids of words of letters: they need no normalising and no splitting, only merges."""
        data = b"\n".join(words)
        if self.alike:
            data = data.decode().lower().replace("\n ", "\n").removeprefix(" ").encode()
        spelled = _SPELLED[np.frombuffer(data, np.uint8)].tobytes().decode("utf-16-le").split("\n")
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(word)] for word in spelled]

    def _encode_new(self, words: list[bytes]) -> None:
        whole = [bool(self.fast and _WHOLE.fullmatch(w)) for w in words]
        quick = iter(self._whole(list(compress(words, whole))))
        ids = [next(quick) if plain else self._full(word.decode()) for word, plain in zip(words, whole)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        found = list(chain.from_iterable(ids))
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum(lengths)]).astype(np.int32)
        self.met = np.concatenate([self.met, np.zeros(len(words), np.int64)])
        self.ids = np.concatenate([self.ids, np.array(found, dtype=np.uint32)])
        self.kept_bytes += sum(map(len, words)) + self.ENTRY_BYTES * len(words)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all UTF-8 texts in a row (uint32), and how many each text has."""
        if self.kept_bytes > self.most_bytes:
            self._make_room()
        data = b"".join(texts)
        if self.alike and b"<|" not in data:  # capitals could turn into a special token
            data = data.translate(_ALIKE)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        stops = np.concatenate([[0], np.cumsum(sizes)])
        starts = _pieces(np.frombuffer(data, np.uint8), stops[:-1][sizes > 0])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        if new := self.numbers.new:
            self._encode_new(new)
            new.clear()
        self.met[numbers] += 1
        found = self._kept().take(pa.array(numbers)).take(words.indices)
        ends = np.asarray(found.offsets).astype(np.int64)
        return np.asarray(found.flatten()), np.diff(ends[np.searchsorted(starts, stops)])


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, kept from task to task."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's, and the new lengths."""
    out = np.full(len(ids) + len(lengths), end_id, dtype=np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)] = ids
    return out, lengths + 1
