"""Tell the language of texts with a small convolutional network over their bytes.

Filters two, three and four bytes wide slide over windows of 256 bytes. The strongest answer of each filter in a
window goes into a softmax layer, and the scores of a text's windows are averaged. The network is trained with
numpy on a bounded sample of labelled windows and then applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.words import text_chunks

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled windows taken per language. Every language that has a label is learned.
WINDOWS_PER_LANGUAGE = 3000
UNDETERMINED = "und"
_REACH = max(WIDTHS) - 1


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last one of a text filled with zeros; and the number of windows of each text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW_BYTES)
    first = (np.cumsum(counts) - counts) * WINDOW_BYTES
    out = np.zeros((int(counts.sum()), WINDOW_BYTES + _REACH), dtype=np.uint8)
    flat = np.zeros(len(out) * WINDOW_BYTES, dtype=np.uint8)
    flat[np.arange(len(data)) + np.repeat(first - offsets[:-1], sizes)] = data
    out[:, :WINDOW_BYTES] = flat.reshape(-1, WINDOW_BYTES)
    return out, counts


class ByteNetwork:
    """Byte filters with max pooling and a softmax layer, trained by Adam on cross-entropy."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 128, rate: float = 0.01) -> None:
        rng = np.random.default_rng(11)
        weights = [*self.filters, self.output, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        while step < steps:
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at: at + batch]
                x, n, step = windows[rows], len(rows), step + 1
                pooled, peaks = [], []
                for f in self.filters:
                    answers = sum(f[k][x[:, k: k + WINDOW_BYTES]] for k in range(len(f)))
                    peaks.append(answers.argmax(axis=1))
                    pooled.append(answers.max(axis=1))
                hidden = np.concatenate(pooled, axis=1)
                error = _softmax(hidden @ self.output + self.bias)
                error[np.arange(n), labels[rows]] -= 1
                error /= n
                back = error @ self.output.T
                slopes = []
                for i, f in enumerate(self.filters):
                    slope = np.zeros_like(f)
                    for k in range(len(f)):
                        seen = x[np.arange(n)[:, None], peaks[i] + k]
                        np.add.at(slope[k], (seen, np.arange(FILTERS)), back[:, i * FILTERS: (i + 1) * FILTERS])
                    slopes.append(slope)
                for w, g, m, s in zip(weights, [*slopes, hidden.T @ error, error.sum(axis=0)], means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def compile(self) -> None:
        """Add up filter weights for all pairs of bytes, so that a position needs two look-ups."""
        self.pairs = np.zeros((2, 65536, len(WIDTHS) * FILTERS), dtype=np.float32)
        for i, f in enumerate(self.filters):
            for half in range(2):
                for k, weights in enumerate(f[2 * half: 2 * half + 2]):
                    pair = weights[:, None] if k == 0 else weights[None, :]
                    self.pairs[half].reshape(256, 256, -1)[:, :, i * FILTERS: (i + 1) * FILTERS] += pair

    def scores(self, windows: np.ndarray, block: int = 64) -> np.ndarray:
        """What the softmax layer gets, one row per window."""
        hidden = np.empty((len(windows), self.pairs.shape[2]), dtype=np.float32)
        for at in range(0, len(windows), block):
            x = windows[at: at + block].astype(np.intp)
            codes = (x[:, :-1] << 8) | x[:, 1:]
            answers = self.pairs[0].take(codes[:, :WINDOW_BYTES], axis=0)
            answers += self.pairs[1].take(codes[:, 2: WINDOW_BYTES + 2], axis=0)
            hidden[at: at + block] = answers.max(axis=1)
        return hidden @ self.output + self.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> ByteNetwork | None:
    """Fit the network on one window of each sampled text that has a label; None if no text has one.

    Up to ``WINDOWS_PER_LANGUAGE`` texts per language are wanted; they are chosen by the hash of their id, or of the text
    where the id is NULL. Rows that share an id, or a text without one, give a single window.
    """
    text, label = F.col(text_column), F.col(label_column)
    place = F.when(F.col(id_column).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_column))
    usable = docs.where(label.isNotNull() & text.rlike(r"\p{L}")).select(
        label.alias("label"), F.pmod(place, F.lit(1 << 30)).alias("draw"), text.alias("text"))
    counts = docs.where(label.isNotNull()).groupBy(label.alias("label")).count()
    # One row per language.
    chosen = usable.join(F.broadcast(counts), "label").where(
        F.col("draw") / 2**30 < WINDOWS_PER_LANGUAGE / F.col("count"))
    start = F.pmod(F.col("draw"), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1))) + 1
    windows = chosen.groupBy("label", "draw").agg(F.min(F.substring("text", start.cast("int"), F.lit(WINDOW_BYTES))).alias("text"))
    rows = windows.select("label", "text").orderBy("label", "text").toArrow()
    if not len(rows):
        return None
    languages = sorted(set(rows["label"].to_pylist()))
    network = ByteNetwork(languages)
    # Every other window is cut short at random, as the last window of a text is.
    sizes = np.random.default_rng(5).integers(16, 2 * WINDOW_BYTES, len(rows)).clip(max=WINDOW_BYTES)
    cut = [t.encode()[:n].ljust(WINDOW_BYTES + _REACH, b"\0") for t, n in zip(rows["text"].to_pylist(), sizes)]
    network.fit(np.frombuffer(b"".join(cut), np.uint8).reshape(len(cut), -1), np.searchsorted(languages, rows["label"].to_pylist()))
    network.compile()
    return network


def _predict(batches: Iterator[pa.RecordBatch], network: ByteNetwork) -> Iterator[pa.RecordBatch]:
    languages = np.array(network.languages, dtype=object)
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            windows, counts = _windows(data, offsets)
            averages = np.zeros((len(counts), len(languages)), dtype=np.float32)
            full = np.flatnonzero(counts)
            if len(full):
                first = (np.cumsum(counts) - counts)[full]
                averages[full] = np.add.reduceat(network.scores(windows), first, axis=0) / counts[full][:, None]
            shares = _softmax(averages.astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(counts)), pa.array(languages[shares.argmax(axis=1)], pa.string()),
                 pa.array(shares.max(axis=1)), batch.column(2).slice(row, len(counts))],
                names=["id", "lang_pred", "score", "lettered"])


def identify_language(docs: DataFrame, network: ByteNetwork | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The likeliest learned language of every whole text, and its probability as ``score``.

    A text without a letter, an empty one and NULL are ``und`` with score 0, and so is every text if there was
    nothing to learn from. Rows that repeat get equal answers; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if network is None:
        found = source.select("id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("lettered"))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(network)
        kind = source.schema["id"].dataType.simpleString()
        found = source.mapInArrow(lambda batches: _predict(batches, shared.value), f"id {kind}, lang_pred string, score double, lettered boolean")
    return found.select(F.col("id").alias(id_column), F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(id_column: str = "doc_id") -> Column:
    """The quarter of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of all stored documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_language(docs, train(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
