"""Language identification by logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters, lower
case, with everything but letters treated as a gap.  A multinomial model with
few non-zero weights is fitted by following the regularised leader with an
elastic-net penalty, and a temperature fitted on texts kept back turns its
scores into probabilities.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.documents import document_rows, pieces

UNDETERMINED = "und"
FEATURE_BITS = 15


@functools.cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each hashed n-gram occurs in the whole text; ``None`` without a letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _letters().take(points)
    if not letters.any():
        return None
    one = np.zeros(len(points) + 3, dtype=np.uint32)
    np.multiply(points, letters, out=one[1:-2])
    one *= np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (one[2:] >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    shift = np.uint32(32 - FEATURE_BITS)
    return np.bincount(np.concatenate([one, two, three]) >> shift, minlength=1 << FEATURE_BITS)


def _sparse(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero places and values of the TF-IDF vector of length one."""
    at = np.flatnonzero(counts != 0)
    values = (counts[at] * idf[at]).astype(np.float32)
    return at, values / max(float(np.sqrt(np.square(values).sum())), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights`` has a row for each n-gram bucket and a column for each language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str) -> tuple[str, float]:
        """The most likely language and its probability; undetermined without a letter."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0
        at, values = _sparse(counts, self.idf)
        likely = _softmax(values @ self.weights[at] / self.temperature)
        best = int(likely.argmax())
        return self.languages[best], float(likely[best])


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
             alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights of a multinomial model after following the regularised leader."""
    z = np.zeros((1 << FEATURE_BITS, classes))
    n = np.zeros_like(z)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            w, seen = weights(z[at], n[at]), n[at]
            error = _softmax(values @ w)
            error[labels[i]] -= 1.0
            gradient = values[:, None] * error
            total = seen + gradient ** 2
            z[at] += gradient - (np.sqrt(total) - np.sqrt(seen)) / alpha * w
            n[at] = total
    return weights(z, n).astype(np.float32)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the true labels most likely."""
    if not len(scores):
        return 1.0
    choices = np.geomspace(0.3, 20, 85)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts with a letter, and in how many of them each n-gram bucket occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.int64)
        for batch in pieces(batches):
            for text in batch.column("text").to_pylist():
                if (counts := ngram_counts(text)) is not None:
                    found[np.flatnonzero(counts != 0)] += 1
                    found[-1] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["bucket", "texts"])

    # One row for each bucket: bounded by the number of features.
    rows = docs.select("text").mapInArrow(run, "bucket long, texts long").groupBy("bucket").agg(
        F.sum("texts").alias("texts")).collect()
    found = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.int64)
    for r in rows:
        found[r.bucket] = r.texts
    return int(found[-1]), found[:-1]


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         sample_per_language: int = 800) -> LanguageModel:
    """Fit a model on the texts whose language is known.

    Document frequencies are counted over all labelled texts.  The weights are
    fitted on a sample, picked by a hash of the id, of about
    ``sample_per_language`` texts of each language; every fifth of these only
    sets the temperature.  Rows without a language, and texts without a letter,
    teach nothing; without any other rows the model knows no language and finds
    every text undetermined.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    total, found = document_frequencies(rows)
    idf = np.log((1.0 + total) / (1.0 + found)).astype(np.float32)
    model = LanguageModel(languages, idf, np.zeros((1 << FEATURE_BITS, len(languages)), dtype=np.float32))
    if not total:
        return LanguageModel([], idf, model.weights)

    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample_per_language / sizes[lang])])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            kept = [(i, lang, *_sparse(counts, idf)) for i, lang, text in zip(*(batch.column(c).to_pylist() for c in
                    ("id", "lang", "text"))) if (counts := ngram_counts(text)) is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in kept], pa.string()), pa.array([r[1] for r in kept], pa.string()),
                 pa.array([r[2].astype("<i4").tobytes() for r in kept], pa.binary()),
                 pa.array([r[3].astype("<f4").tobytes() for r in kept], pa.binary())],
                names=["id", "lang", "at", "values"])

    sample = (rows.where(place < share[F.col("lang")]).select("id", "lang", "text")
              .mapInArrow(vectors, "id string, lang string, at binary, values binary").collect())
    sample.sort(key=lambda r: (r.id or "", r.lang, bytes(r.at)))
    vectors_of = [(np.frombuffer(r.at, "<i4"), np.frombuffer(r["values"], "<f4")) for r in sample]
    labels = np.array([languages.index(r.lang) for r in sample], dtype=np.int64)
    back = np.arange(len(sample)) % 5 == 4
    model.weights = fit_ftrl([v for v, b in zip(vectors_of, back) if not b], labels[~back], len(languages))
    scores = np.array([v @ model.weights[at] for (at, v), b in zip(vectors_of, back) if b])
    model.temperature = fit_temperature(scores, labels[back])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every row with an id.

    A null text, or one without a letter, is undetermined (``und``) with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in pieces(batches):
            found = [known.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return document_rows(docs, id_col, text_col).mapInArrow(run, "doc_id long, lang_pred string, score double")
