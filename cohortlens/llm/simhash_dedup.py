"""Near-duplicate documents by SimHash fingerprints compared bit-sliced.

A fingerprint holds, for each of 64 bits, whether most word shingles of a text
have it set in their hash.  Similar texts differ in few bits.

To find all pairs within ``radius`` bits, the 64 bits are cut into bands so that
such a pair must agree on some combination of bands.  Fingerprints that agree
there form a block, and a block's fingerprints are compared with each other from
bit planes: one machine word holds one bit of 64 fingerprints, and carry-save
counters add up 64 distances with a few operations.  Words whose 64 distances
all exceed the radius are abandoned early.
"""

from __future__ import annotations

from itertools import combinations
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import Forest, connected_components
from cohortlens.llm.documents import document_rows, pieces, utf8
from cohortlens.session import materialize

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


_GAP = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


def _turned(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


def string_hashes(text: bytes, starts: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of the strings of ``text`` that begin at ``starts``; short ones of one size are hashed together."""
    one, two, three, four, five = _PRIMES
    padded = text + bytes(8)
    words = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    found = np.empty(len(starts), dtype=np.uint64)
    kind = np.minimum(sizes, 32).astype(np.uint8)
    order = np.argsort(kind, kind="stable")
    ends = np.cumsum(np.bincount(kind, minlength=33))
    for size in range(32):
        rows = order[ends[size - 1] if size else 0:ends[size]]
        if not len(rows):
            continue
        at = starts[rows]
        h = np.full(len(rows), seed + int(five) + size & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
        for _ in range(size // 8):
            h = _turned(h ^ (_turned(words[at] * two, 31) * one), 27) * one + four
            at = at + 8
        if size & 4:
            h = _turned(h ^ ((words[at] & np.uint64(0xFFFFFFFF)) * one), 23) * two + three
            at = at + 4
        for _ in range(size & 3):
            h = _turned(h ^ ((words[at] & np.uint64(0xFF)) * five), 11) * one
            at = at + 1
        h = (h ^ (h >> np.uint64(33))) * two
        h = (h ^ (h >> np.uint64(29))) * three
        found[rows] = h ^ (h >> np.uint64(32))
    long = order[ends[31]:]
    digest = xxhash.xxh64_intdigest
    found[long] = np.fromiter((digest(text[a:a + n], seed) for a, n in zip(starts[long].tolist(), sizes[long].tolist())),
                              np.uint64, len(long))
    return found


def text_fingerprints(texts: list[bytes], words: int = 3, seed: int = 42) -> np.ndarray:
    """SimHash of each UTF-8 text: A-Z lower-cased, shingles of ``words`` words."""
    data = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    inside = ~_GAP[data]
    behind = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1  # the gap after each word
    kept = inside.copy()
    kept[behind] = True
    joined = np.where(inside, data, 32).astype(np.uint8)[kept]
    ends = np.flatnonzero(joined == 32)
    starts = np.concatenate([[0], ends + 1])
    last = np.searchsorted(behind, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1))
    count = np.diff(last, prepend=0)
    width = np.minimum(count, words)
    shingles = np.where(count > 0, count - width + 1, 0)
    stops = np.cumsum(shingles)
    first = np.arange(shingles.sum()) + np.repeat(last - count - stops + shingles, shingles)
    at = starts[first]
    hashes = string_hashes(joined.tobytes(), at, ends[first + np.repeat(width, shingles) - 1] - at, seed)
    found = np.zeros((len(texts), 64), dtype=bool)
    for row, (stop, n) in enumerate(zip(stops.tolist(), shingles.tolist())):
        ones = np.zeros(64, dtype=np.int64)
        for i in range(stop - n, stop, 4096):
            part = hashes[i:min(i + 4096, stop)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        found[row] = 2 * ones > n
    return np.packbits(found, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """``text_fingerprints`` of a single text."""
    return int(text_fingerprints([text], words, seed)[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            bits = text_fingerprints(utf8(batch), words, seed)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "bits"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def band_masks(radius: int, key_bits: int) -> list[int]:
    """Masks of about ``key_bits`` bits; words within ``radius`` bits agree on at least one."""
    agree = 1
    while agree < 4 and 64 * agree // (radius + agree) < key_bits:
        agree += 1
    bands = np.array_split(np.arange(64), radius + agree)
    return [sum(1 << int(b) for b in np.concatenate([bands[i] for i in chosen])[:key_bits])
            for chosen in combinations(range(len(bands)), agree)]


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` (uint64) whose words differ in at most ``radius`` bits."""
    padded = np.zeros(-(-len(b) // 64) * 64, dtype=np.uint64)
    padded[:len(b)] = b
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    counters = max(1, radius.bit_length())
    for first in range(0, len(a), 256):
        query = a[first:first + 256]
        # Rows of (query, word) that are still in the running; all at first.
        q, w = (x.ravel() for x in np.indices((len(query), planes.shape[1])))
        count = [np.zeros(len(q), dtype=np.uint64) for _ in range(counters)]
        over = np.zeros(len(q), dtype=np.uint64)
        for plane in range(0, 64, 2):
            one, two = (planes[p][w] ^ (_ALL * ((query >> np.uint64(p)) & np.uint64(1)))[q]
                        for p in (plane, plane + 1))
            half = count[0] ^ one
            carry = (count[0] & one) | (half & two)
            count[0] = half ^ two
            for i in range(1, counters):
                count[i], carry = count[i] ^ carry, count[i] & carry
            over |= carry
            if plane in (18, 24, 30, 40):
                alive = over != _ALL
                q, w, over, count = q[alive], w[alive], over[alive], [c[alive] for c in count]
        row, bit = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left, right = q[row] + first, w[row] * 64 + bit
        real = right < len(b)
        left, right = left[real], right[real]
        near = np.bitwise_count(a[left] ^ b[right]) <= radius
        yield left[near], right[near]


def _block_links(radius: int):
    def run(key, table):
        """Links that connect what is close in a block, at most one for each fingerprint."""
        tile_a, tile_b = key[-2].as_py(), key[-1].as_py()
        bits = np.asarray(table.column("bits"), dtype=np.int64).view(np.uint64)
        docs = np.asarray(table.column("first_doc"))
        tile = np.asarray(table.column("tile"))
        a, b = np.flatnonzero(tile == tile_a), np.flatnonzero(tile == tile_b)
        forest = Forest(len(bits))
        for left, right in close_pairs(bits[a], bits[b], radius):
            forest.link(a[left], b[right])
        nodes, roots = forest.edges()
        return pa.table({"a": docs[nodes], "b": docs[roots]})
    return run


def near_links(distinct: DataFrame, radius: int = 3, block: int = 2048, tile: int = 8192) -> DataFrame:
    """Links between the ``first_doc`` of fingerprints (``bits``, each once) within ``radius``.

    Blocks hold about ``block`` fingerprints when these spread evenly.  A block
    with more than ``tile`` is cut into tiles, and each pair of tiles is a
    group of its own, so that no task holds a large block whole.
    """
    n = distinct.count()
    masks = band_masks(radius, max(0, (n // block).bit_length()))
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("bits", "first_doc", F.posexplode(
        F.array(*[F.col("bits").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "value"))
    large = materialize(keyed.groupBy("mask", "value").agg(F.ceil(F.count(F.lit(1)) / tile).alias("tiles"))
                        .where("tiles > 1"), "large-blocks")
    tiles = F.coalesce(F.col("tiles"), F.lit(1))
    own = F.pmod(F.xxhash64("bits"), tiles).cast("int")
    placed = (keyed.join(large, ["mask", "value"], "left").withColumn("tile", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), (tiles - 1).cast("int"))))
              .select("mask", "value", F.least("tile", "other").alias("tile_a"),
                      F.greatest("tile", "other").alias("tile_b"), "bits", "first_doc", "tile"))
    return placed.groupBy("mask", "value", "tile_a", "tile_b").applyInArrow(_block_links(radius), "a long, b long")


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint every document and group those linked by close fingerprints.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of at most ``radius``
    differing bits, the document's own included.

    Null, empty and blank texts have fingerprint zero and link like any other;
    texts of fewer than ``words`` words count as one shingle.  Rows that repeat
    an id come out as often as they went in; rows without an id are left out.
    """
    marked = materialize(fingerprints(document_rows(docs, id_col, text_col), words), "fingerprints")
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    found = connected_components(near_links(distinct, radius))
    component = distinct.join(found, distinct.first_doc == found.node, "left").select(
        "bits", F.coalesce("component", "first_doc").alias("component_id"))
    return marked.join(component, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
