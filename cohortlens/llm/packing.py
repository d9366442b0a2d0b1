"""Training sequences by power-of-two decomposition.

A document of n tokens is cut into full sequences and, for the rest, one piece
for each binary digit of its length.  Every piece is a sequence of its own:
pieces of one length form a bucket from which batches are drawn, so nothing is
padded and no sequence crosses documents.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.documents import document_rows, pieces, utf8
from cohortlens.llm.word_tokens import with_end, word_encoder

_PIECES = "doc_id long, start long, length long, doc_tokens long, tokens binary"


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece lengths of all documents in a row, longest first, and the number for each document.

    ``longest`` is a power of two.
    """
    digits = longest >> np.arange(1, longest.bit_length())
    full, rest = np.divmod(lengths, longest)
    counts = np.concatenate([full[:, None], (rest[:, None] & digits) > 0], axis=1).astype(np.int64)
    sizes = np.broadcast_to(np.concatenate([[longest], digits]), counts.shape)
    return np.repeat(sizes.ravel(), counts.ravel()), counts.sum(1)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length`` (a power of two, the bucket), ``doc_tokens``,
    ``tokens`` (little-endian unsigned 32-bit ids), ``sequence_id`` and
    ``offset`` within the sequence, always 0.  To keep the buckets apart on
    disk, write the result with ``partitionBy("length")``.

    A null or empty text is one piece that holds the end id alone.  Rows
    without an id are left out; an empty table gives an empty result.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in pieces(batches):
            ids, lengths = with_end(*encoder.encode(utf8(batch)), end_id)
            sizes, counts = binary_pieces(lengths, longest)
            ends = np.cumsum(sizes)
            first = np.repeat(np.cumsum(lengths) - lengths, counts)
            offsets = np.concatenate([[0], ends]).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.asarray(batch.column("doc_id")), counts)),
                pa.array(ends - sizes - first), pa.array(sizes), pa.array(np.repeat(lengths, counts)),
                pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
            ], names=["doc_id", "start", "length", "doc_tokens", "tokens"])

    return (document_rows(docs, id_col, text_col).mapInArrow(run, _PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
