"""Byte-level BPE that encodes text shared by documents once.

Texts are cut where a hash over the last bytes says so, so equal passages give
equal chunks wherever they stand.  Each distinct chunk is encoded once per task.
A cut may fall inside a word; around every join the text is therefore encoded
again, from the last place in front of it to the first one behind it where both
encodings must have a token boundary: between a printing character and white
space.  If a chunk has no such place, the repair goes on into the next chunk.
"""

from __future__ import annotations

import functools
import re
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cohortlens.llm.documents import document_rows, pieces, utf8
from cohortlens.llm.word_tokens import WordEncoder

# Pre-tokenisation never joins a printing ASCII character to white space behind it.
_BOUNDARY = re.compile(rb"(?<=[!-~])(?=[ \t\n\r])")


def chunk_cuts(text: bytes, mean: int = 1024) -> np.ndarray:
    """Start of each content-defined chunk; never inside a UTF-8 character."""
    if len(text) < 17:
        return np.zeros(1, dtype=np.int64)
    data = np.frombuffer(text, dtype=np.uint8)
    words = np.ndarray((len(text) - 15,), dtype="<u8", buffer=data, strides=(1,))
    more = np.ndarray((len(text) - 15,), dtype="<u8", buffer=data, offset=8, strides=(1,))
    rolled = (words * np.uint64(0x9E3779B97F4A7C15)) ^ (more * np.uint64(0xC2B2AE3D27D4EB4F))
    at = np.flatnonzero(rolled >> np.uint64(32) < np.uint64((1 << 32) // mean)) + 16
    at = at[at < len(text)]
    return np.concatenate([[0], at[data[at] & 0xC0 != 0x80]])


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies spell printing bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Spelling:
    """The bytes that each id of the tokenizer ``tokenizer`` stands for."""

    def __init__(self, tokenizer: Tokenizer):
        byte_of = _byte_of_symbol()
        added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = added[i] if i in added else bytes(byte_of[c] for c in token)
        self.sizes = np.array([len(s) for s in spelled])
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.spelled = np.frombuffer(b"".join(spelled), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that the ids spell."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.spelled[np.repeat(self.offsets[ids] - ends + sizes, sizes) + np.arange(total)].tobytes()


class ChunkEncoder:
    """Encodes like the tokenizer in ``path``, without adding special tokens.

    New chunks and repairs are encoded word by word, so that a word which
    stands in many chunks costs a look-up.
    """

    def __init__(self, path: str, cache_bytes: int = 16 << 20, word_bytes: int = 64 << 20):
        self.words = WordEncoder(path, word_bytes)
        self.sizes = Spelling(self.words.tokenizer).sizes
        self.cache_bytes = cache_bytes
        self.cache: dict[bytes, np.ndarray] = {}
        self.cached = 0

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        ids, lengths = self.words.encode(texts)
        ends = np.cumsum(lengths).tolist()
        # Copies, so that a kept chunk doesn't hold on to all that were encoded with it.
        return [ids[a:b].copy() for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        if self.cached > self.cache_bytes:
            self.cache, self.cached = {}, 0
        cuts = [[*chunk_cuts(t).tolist(), len(t)] for t in texts]
        chunks = [[t[a:b] for a, b in zip(c, c[1:])] for t, c in zip(texts, cuts)]
        new = list(dict.fromkeys(c for row in chunks for c in row if c not in self.cache))
        self.cache.update(zip(new, self._encode(new)))
        self.cached += sum(map(len, new))
        plans = [self._plan(t, c) for t, c in zip(texts, cuts)]
        repairs = iter(self._encode([t[a:b] for t, plan in zip(texts, plans) for k, a, b in plan if k < 0]))
        out = []
        for row, cut, plan in zip(chunks, cuts, plans):
            parts = []
            for k, a, b in plan:
                if k < 0:
                    parts.append(next(repairs))
                    continue
                ids = self.cache[row[k]]
                if a > cut[k] or b < cut[k + 1]:
                    ends = np.cumsum(self.sizes[ids])
                    ids = ids[np.searchsorted(ends, a - cut[k], side="right"):
                              np.searchsorted(ends, b - cut[k], side="right")]
                parts.append(ids)
            out.append(np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32))
        return out

    @staticmethod
    def _plan(text: bytes, cut: list[int]) -> list[tuple[int, int, int]]:
        """What to take from which chunk, and with -1 what to encode again, in order."""
        plan, done, broken = [], 0, False  # all before ``done`` is planned; ``broken``: a repair begins there
        for k, (start, stop) in enumerate(zip(cut, cut[1:])):
            if broken:
                sound = _BOUNDARY.search(text, start, stop)
                if not sound:
                    continue
                plan.append((-1, done, sound.start()))
                done, broken = sound.start(), False
            if stop == len(text):
                break
            if _BOUNDARY.match(text, stop):
                last = stop
            else:
                last, reach = done, 32
                while last == done and stop - reach // 2 > done:
                    for m in _BOUNDARY.finditer(text, max(done, stop - reach), stop):
                        last = m.start()
                    reach *= 4
                broken = True
            if last > done:
                plan.append((k, done, last))
            done = last
        if done < len(text):
            plan.append((-1 if broken else len(cut) - 2, done, len(text)))
        return plan


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


@functools.lru_cache(maxsize=1)
def _spelling(path: str) -> Spelling:
    return Spelling(Tokenizer.from_file(path))


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids) of every row with an id.

    A null or empty text has no tokens.  Special tokens spelled out in a text
    are recognised, as the tokenizer itself does.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in pieces(batches, 2 << 20):
            ids = encoder.encode(utf8(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())], names=["doc_id", "n_tokens", "tokens"])

    return document_rows(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_tokens long, tokens binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the ``text`` that ``tokens`` spells; a null ``tokens`` spells an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = _spelling(tokenizer_path)
        for batch in pieces(batches, 2 << 20, "tokens"):
            texts = [spelling.decode(np.frombuffer(t or b"", "<u4")).decode(errors="replace")
                     for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_tokens", "tokens")),
                                              pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "tokens", "text"])

    return encoded.select("doc_id", "n_tokens", "tokens").mapInArrow(
        run, "doc_id long, n_tokens long, tokens binary, text string")
