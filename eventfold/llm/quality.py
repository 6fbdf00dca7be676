"""Score text quality with an additive model of look-up tables, learned by cyclic boosting of shallow trees.

A text is measured by the make-up of its bytes and words. The model holds one table per measure and one for each
of the few pairs that add most; a score is the sum of one entry from each. Scoring is therefore a handful of
vectorised additions, and each table can be read to see what a measure does.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.words import BETWEEN_SPACES, runs_of_words, split_words, text_chunks
from eventfold.session import cut_lineage

#: Labelled texts that the model is fitted on at most.
TRAINING_TEXTS = 20_000
MEASURES = ("bytes", "words", "upper", "digits", "line_ends", "stops", "commas", "marks", "symbols", "beyond_ascii",
            "word_length", "short_words", "distinct_words", "distinct_runs")

_KINDS = np.full(256, 9, dtype=np.int64)
_KINDS[:128] = 8
for _kind, _characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c",
                                     b"\n", b".", b",", b"!?;:'\"-()")):
    _KINDS[list(_characters)] = _kind


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` per text. An empty text has zeros throughout."""
    texts, sizes = len(offsets) - 1, np.diff(offsets)
    kinds = _KINDS[data]
    kinds += np.repeat(np.arange(texts) * 10, sizes)
    shares = np.bincount(kinds, minlength=texts * 10).reshape(texts, 10) / np.maximum(sizes, 1)[:, None]
    words = split_words(data, offsets, BETWEEN_SPACES)
    counts = np.diff(words.first)
    some = np.maximum(counts, 1)
    lengths = words.ends - words.starts
    total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[words.first])
    runs = runs_of_words(words.hashes, 3)
    distinct = np.zeros((texts, 2))
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        distinct[i] = len(np.unique(words.hashes[a:b])), len(np.unique(runs[a: max(b - 2, a)]))
    return np.column_stack([
        np.log1p(sizes), np.log1p(counts), shares[:, 1], shares[:, 2], shares[:, 4], shares[:, 5], shares[:, 6], shares[:, 7],
        shares[:, 8], shares[:, 9], total(lengths) / some, total(lengths <= 3) / some, distinct[:, 0] / some,
        distinct[:, 1] / np.maximum(counts - 2, 1)]).astype(np.float32)


class AdditiveModel:
    """Log-odds as a sum of tables over binned measures and over pairs of them."""

    def __init__(self, bins: int = 32, pair_bins: int = 8, pairs: int = 5, rounds: int = 120, rate: float = 0.1):
        self.bins, self.pair_bins, self.n_pairs, self.rounds, self.rate = bins, pair_bins, pairs, rounds, rate

    def _codes(self, x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)])

    @staticmethod
    def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
        """Steps of a regression tree over ordered bins, split where that lowers the loss most."""
        value = slope.sum() / (weight.sum() + 1)
        if depth and len(slope) > 1:
            left, below = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
            gain = left**2 / (below + 1) + (slope.sum() - left) ** 2 / (weight.sum() - below + 1)
            cut = int(gain.argmax()) + 1
            if gain[cut - 1] > slope.sum() ** 2 / (weight.sum() + 1) + 1e-9:
                return np.concatenate([AdditiveModel._tree(slope[:cut], weight[:cut], depth - 1),
                                       AdditiveModel._tree(slope[cut:], weight[cut:], depth - 1)])
        return np.full(len(slope), value)

    def _quadrants(self, slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        """The best split of a two-way table into four corners, and how much it explains."""
        s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
        corners = lambda t: (t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1],
                             t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1])
        values = [a / (b + 1) for a, b in zip(corners(s), corners(w))]
        gain = sum(a * v for a, v in zip(corners(s), values))
        i, j = np.unravel_index(gain.argmax(), gain.shape)
        step = np.empty_like(slope)
        step[: i + 1, : j + 1], step[: i + 1, j + 1:], step[i + 1:, : j + 1], step[i + 1:, j + 1:] = (v[i, j] for v in values)
        return float(gain[i, j]), step

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Visit the measures in turn, each time adding a small step of a shallow tree; then the best pairs."""
        cuts = lambda column, n: np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1]))
        self.edges = [cuts(column, self.bins) for column in x.T]
        self.pair_edges = [cuts(column, self.pair_bins) for column in x.T]
        codes, coarse = self._codes(x, self.edges), self._codes(x, self.pair_edges)
        share = (y.sum() + 1) / (len(y) + 2)
        self.start = float(np.log(share / (1 - share)))
        self.tables = [np.zeros(self.bins) for _ in x.T]
        odds = np.full(len(y), self.start)

        def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-odds))
            return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

        for _ in range(self.rounds):
            for j, table in enumerate(self.tables):
                step = self.rate * self._tree(*slopes(codes[:, j], self.bins), depth=2)
                table += step
                odds += step[codes[:, j]]
        n = self.pair_bins
        cells = {(i, j): coarse[:, i] * n + coarse[:, j] for i, j in combinations(range(x.shape[1]), 2)}
        square = lambda at: tuple(v.reshape(n, n) for v in slopes(at, n * n))
        best = sorted(cells, key=lambda pair: -self._quadrants(*square(cells[pair]))[0])[: self.n_pairs]
        self.pair_tables = {pair: np.zeros((n, n)) for pair in best}
        for _ in range(self.rounds):
            for pair, table in self.pair_tables.items():
                step = self.rate * self._quadrants(*square(cells[pair]))[1]
                table += step
                odds += step.ravel()[cells[pair]]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        codes, coarse = self._codes(x, self.edges), self._codes(x, self.pair_edges)
        odds = self.start + sum(table[codes[:, j]] for j, table in enumerate(self.tables))
        odds = odds + sum(table[coarse[:, i], coarse[:, j]] for (i, j), table in self.pair_tables.items())
        return 1 / (1 + np.exp(-odds))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            rows = measure(data, offsets)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(MEASURES)), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(rows)), flat], names=["id", "measures"])


def measure_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measures of every whole text, stored once for fitting and scoring: ``id`` and ``measures``."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return cut_lineage(source.mapInArrow(_measured, f"id {kind}, measures array<float>"))


def fit_quality(measured: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality") -> AdditiveModel | None:
    """Fit the model on labelled texts, ``TRAINING_TEXTS`` of them at most, chosen by the hash of their id.

    NULL labels are left out. None if nothing is labelled.
    """
    known = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    rows = measured.join(known, "id").orderBy(F.xxhash64("id"), "id", "label").limit(TRAINING_TEXTS).select("measures", "label").toArrow()
    if not len(rows):
        return None
    x = np.array(rows["measures"].combine_chunks().flatten()).reshape(len(rows), -1)
    return AdditiveModel().fit(x, (np.array(rows["label"]) > 0).astype(float))


def score_quality(measured: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every measured text; 1 throughout without a model.

    Empty and NULL texts are scored like any other, by measures of zero. Rows that repeat get equal scores.
    """
    if model is None:
        return measured.select("id", F.lit(1.0).alias("score"))
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).flatten()).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(x))], names=["id", "score"])

    return measured.mapInArrow(score, f"id {measured.schema['id'].dataType.simpleString()}, score double")


def held_out(id_column: str = "doc_id") -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def rate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5)."""
    measured = measure_texts(docs)
    scored = score_quality(measured, fit_quality(measured, labels.where(~held_out())))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all stored documents."""
    return rate_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
