"""Lossless compression of token ids: adaptive context mixing and a range coder.

For each token the model names two candidates, the id that last followed the two
ids before it (order 2) and the one before it (order 1).  How far both have been
right lately selects the probabilities of "first candidate", "second candidate"
and "neither"; in the last case the id itself is coded by how often each id has
occurred (order 0).  All of this adapts as coding goes on and starts anew in
each block, so any block can be decoded alone.

A block is cut into lanes that are coded side by side, step by step, and share
the model: numpy then handles one token of every lane at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

_WORD = np.uint64(16)
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
_HASH_BITS = 18
_SURE = 15
_LANE_TOKENS = 256


# How sure a candidate is after it was wrong (first row) or right (second row).
_NEXT_SURE = np.array([np.arange(_SURE + 1) // 2, np.minimum(np.arange(_SURE + 1) + 1, _SURE)])


class _Model:
    """``follow1`` and ``follow2`` hold, for each context, 16 times the id that last followed it plus how sure it is."""

    def __init__(self, ids: int, lanes: int):
        self.counts = np.ones(ids, dtype=np.int64)
        self.ends = np.cumsum(self.counts)
        self.odds = np.ones(((_SURE + 1) ** 2, 3), dtype=np.int64)
        self.follow1, self.follow2 = np.zeros(ids, np.int64), np.zeros(1 << _HASH_BITS, np.int64)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def candidates(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Both candidates for the next token of the first ``n`` lanes."""
        self.at1 = self.last[:n]
        self.at2 = ((self.before[:n] * 0x9E3779B1 + self.at1) * 0x85EBCA6B >> 11) & ((1 << _HASH_BITS) - 1)
        found1, found2 = self.follow1[self.at1], self.follow2[self.at2]
        self.sure1, self.sure2 = found1 & _SURE, found2 & _SURE
        self.context = self.sure2 * (_SURE + 1) + self.sure1
        self.odds_ends = np.cumsum(self.odds, axis=1)
        self.guess1, self.guess2 = found1 >> 4, found2 >> 4
        return self.guess2, self.guess1

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        n = len(ids)
        self.odds += 24 * np.bincount(self.context * 3 + outcome, minlength=self.odds.size).reshape(-1, 3)
        new = ids[outcome == 2]
        if len(new):
            self.counts += 24 * np.bincount(new, minlength=len(self.counts))
            self.ends = np.cumsum(self.counts)
        spelled = ids << 4
        self.follow1[self.at1] = spelled | _NEXT_SURE.ravel()[(self.guess1 == ids) * (_SURE + 1) + self.sure1]
        self.follow2[self.at2] = spelled | _NEXT_SURE.ravel()[(self.guess2 == ids) * (_SURE + 1) + self.sure2]
        self.before[:n], self.last[:n] = self.at1.copy(), ids


class _Coder:
    """Carry-less range coder over many lanes; ``low`` and ``range`` have a value for each."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, dtype=np.uint64)
        self.range = np.full(lanes, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
        self.everyone = np.arange(lanes)

    def part(self, lanes: np.ndarray | slice, total: np.ndarray | np.int64) -> np.ndarray:
        """What one of ``total`` shares of each lane's range measures."""
        return self.range[lanes] // total.astype(np.uint64)

    def narrow(self, lanes: np.ndarray | slice, part: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        width = part * size.astype(np.uint64)
        self.low[lanes] += part * start.astype(np.uint64)
        self.range[lanes] = width
        lanes = self.everyone[lanes][width < _TOP]  # the others have no settled word
        while len(lanes):
            low, width = self.low[lanes], self.range[lanes]
            settled = (low ^ (low + width)) < _TOP
            short = ~settled & (width < _BOTTOM)
            width = np.where(short, (~low + np.uint64(1)) & (_BOTTOM - np.uint64(1)), width)
            moving = settled | short
            lanes, low, width = lanes[moving], low[moving], width[moving]
            if len(lanes):
                self.shift(lanes, low)
                self.low[lanes] = low << _WORD
                self.range[lanes] = width = width << _WORD
                lanes = lanes[width < _TOP]


class _Encoder(_Coder):
    def __init__(self, lanes: int):
        super().__init__(lanes)
        self.lanes, self.words = [], []

    def shift(self, lanes: np.ndarray, low: np.ndarray) -> None:
        self.lanes.append(lanes)
        self.words.append((low >> np.uint64(48)).astype("<u2"))


class _Decoder(_Coder):
    def __init__(self, words: np.ndarray, starts: np.ndarray):
        super().__init__(len(starts))
        self.words, self.next = np.concatenate([words, np.zeros(4, words.dtype)]).astype(np.uint64), starts.copy()
        self.code = np.zeros(len(starts), dtype=np.uint64)
        for _ in range(4):
            self.shift(np.arange(len(starts)), self.low)

    def shift(self, lanes: np.ndarray, low: np.ndarray) -> None:
        self.code[lanes] = (self.code[lanes] << _WORD) | self.words[self.next[lanes]]
        self.next[lanes] += 1

    def target(self, lanes: np.ndarray | slice, part: np.ndarray, total: np.ndarray | np.int64) -> np.ndarray:
        return np.minimum((self.code[lanes] - self.low[lanes]) // part, total.astype(np.uint64) - np.uint64(1)).astype(np.int64)


def _shape(n: int) -> tuple[int, int]:
    """Tokens of a lane and number of lanes."""
    steps = max(1, min(n, _LANE_TOKENS))
    return steps, -(-n // steps)


def encode_block(ids: np.ndarray) -> bytes:
    """Header (number of tokens, of ids and CRC-32 of the unsigned 32-bit tokens), words of each lane, words."""
    n = len(ids)
    header = np.array([n, int(ids.max()) + 1 if n else 0, zlib.crc32(ids.astype("<u4").tobytes())], dtype="<u4")
    if not n:
        return header.tobytes()
    steps, lanes = _shape(n)
    model, coder = _Model(int(header[1]), lanes), _Encoder(lanes)
    grid = np.zeros(steps * lanes, dtype=np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    everyone = np.arange(lanes)
    for step in range(steps):
        live = everyone[:-(-(n - step) // steps)]
        token = grid[step, :len(live)]
        second, first = model.candidates(len(live))
        outcome = (token != second) * (1 + (token != first))
        slot = model.context * 3 + outcome
        size = model.odds.ravel()[slot]
        everywhere = slice(len(live))
        part = coder.part(everywhere, model.odds_ends[:, 2][model.context])
        coder.narrow(everywhere, part, model.odds_ends.ravel()[slot] - size, size)
        new = live[outcome == 2]
        if len(new):
            spelled = token[new]
            size = model.counts[spelled]
            coder.narrow(new, coder.part(new, model.ends[-1]), model.ends[spelled] - size, size)
        model.learn(token, outcome)
    for _ in range(4):
        coder.shift(everyone, coder.low)
        coder.low = coder.low << _WORD
    owner = np.concatenate(coder.lanes)
    words = np.concatenate(coder.words)[np.argsort(owner.astype(np.min_scalar_type(lanes)), kind="stable")]
    return header.tobytes() + np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + words.tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """The tokens of a block; raises ``ValueError`` if they don't match its checksum."""
    n, ids, checksum = np.frombuffer(data, "<u4", 3).tolist()
    if not n:
        return np.zeros(0, dtype=np.uint32)
    steps, lanes = _shape(n)
    sizes = np.frombuffer(data, "<u4", lanes, 12).astype(np.int64)
    model = _Model(ids, lanes)
    coder = _Decoder(np.frombuffer(data, "<u2", -1, 12 + 4 * lanes), np.cumsum(sizes) - sizes)
    grid = np.zeros((steps, lanes), dtype=np.uint32)
    everyone = np.arange(lanes)
    for step in range(steps):
        live = everyone[:-(-(n - step) // steps)]
        second, first = model.candidates(len(live))
        everywhere, total = slice(len(live)), model.odds_ends[:, 2][model.context]
        part = coder.part(everywhere, total)
        place = coder.target(everywhere, part, total)
        outcome = (place >= model.odds_ends[:, 0][model.context]).astype(np.int64) + (
            place >= model.odds_ends[:, 1][model.context])
        slot = model.context * 3 + outcome
        size = model.odds.ravel()[slot]
        coder.narrow(everywhere, part, model.odds_ends.ravel()[slot] - size, size)
        token = np.where(outcome == 0, second, first)
        new = live[outcome == 2]
        if len(new):
            part = coder.part(new, model.ends[-1])
            place = coder.target(new, part, model.ends[-1])
            order = np.argsort(place)  # a search in order stays in the processor's cache
            spelled = np.empty_like(place)
            spelled[order] = np.searchsorted(model.ends, place[order], side="right")
            size = model.counts[spelled]
            coder.narrow(new, part, model.ends[spelled] - size, size)
            token[new] = spelled
        grid[step, :len(live)] = token
        model.learn(token, outcome)
    tokens = np.ascontiguousarray(grid.T).ravel()[:n]
    if zlib.crc32(tokens.astype("<u4").tobytes()) != checksum:
        raise ValueError("the block is damaged: its tokens don't match the checksum")
    return tokens
