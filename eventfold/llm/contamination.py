"""Find benchmark passages that stand verbatim in documents, with suffix arrays over shards of the corpus.

Every shard, half a megabyte of documents, sorts the suffixes of its word sequence. Each suffix of each benchmark
item is then looked up by binary search, which gives all places where its first words occur. Words that no
benchmark item has can't be part of a match, so only suffixes that begin with enough known words are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.words import LETTERS_AND_DIGITS, split_words, text_chunks
from eventfold.session import cut_lineage

WINDOW_WORDS = 10
SHARD_BYTES = 1 << 19
#: Benchmark text that is searched for at once. More is dealt to several passes over the corpus.
BLOCK_BYTES = 64 << 20

RESULT = "id {}, n_words long, spans array<struct<start: int, end: int>>, items array<string>"


class Windows:
    """The suffixes of benchmark items, cut to their first ten words, as sorted keys with the items that hold them."""

    def __init__(self, ids: list[str], texts: list[str | None]):
        column = pa.array(texts, pa.large_string())
        found = [split_words(data, offsets, LETTERS_AND_DIGITS) for _, data, offsets in text_chunks(column, max(BLOCK_BYTES, 1))]
        items = [w.hashes[a:b] for w in found for a, b in zip(w.first[:-1], w.first[1:])]
        self.vocabulary = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]))
        self.item_ids = np.array(ids, dtype=object)
        rows, lengths, owners = [], [], []
        for item, hashes in enumerate(items):
            width = min(WINDOW_WORDS, len(hashes))
            if width:
                codes = np.searchsorted(self.vocabulary, hashes) + 1
                suffixes = np.lib.stride_tricks.sliding_window_view(codes, width)
                rows.append(np.pad(suffixes, ((0, 0), (0, WINDOW_WORDS - width))))
                lengths += [width] * len(suffixes)
                owners += [item] * len(suffixes)
        keys = _as_keys(np.concatenate(rows)) if rows else np.zeros(0, "S1")
        self.keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        self.lengths = np.array(lengths, dtype=np.int64)[first] if rows else np.zeros(0, np.int64)
        by_key = np.argsort(inverse, kind="stable")
        self.owners = np.array(owners, dtype=np.int64)[by_key] if rows else np.zeros(0, np.int64)
        self.first_owner = np.searchsorted(inverse[by_key], np.arange(len(self.keys) + 1))


def _as_keys(codes: np.ndarray) -> np.ndarray:
    """Rows of ten word codes as byte strings that sort like the rows."""
    return np.ascontiguousarray(codes.astype(">u4")).view(f"S{4 * WINDOW_WORDS}").ravel()


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of several ranges, one after the other."""
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)


def search_shard(hashes: np.ndarray, first: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur in the documents of a shard: (first word of each occurrence, number of the window)."""
    none = np.zeros(0, np.int64)
    if not len(hashes) or not len(windows.keys):
        return none, none
    near = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    codes = np.where(windows.vocabulary[near] == hashes, near + 1, 0)
    stops = np.union1d(np.flatnonzero(codes == 0), first)
    places = np.arange(len(hashes))
    known = np.where(codes == 0, 0, stops[np.searchsorted(stops, places, side="right")] - places)
    suffixes = np.flatnonzero(known >= windows.lengths.min())
    if not len(suffixes):
        return none, none
    padded = np.concatenate([codes, np.zeros(WINDOW_WORDS, codes.dtype)])
    rows = padded[suffixes[:, None] + np.arange(WINDOW_WORDS)]
    rows[np.arange(WINDOW_WORDS) >= known[suffixes][:, None]] = 0
    keys = _as_keys(rows)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    begins = np.searchsorted(keys, windows.keys, side="left")
    ends = np.searchsorted(keys, windows.keys, side="right")
    for length in np.unique(windows.lengths[windows.lengths < WINDOW_WORDS]):
        short = np.flatnonzero(windows.lengths == length)
        last = np.frombuffer(windows.keys[short].tobytes(), np.uint8).reshape(len(short), -1).copy()
        last[:, 4 * length:] = 255
        ends[short] = np.searchsorted(keys, last.view(keys.dtype).ravel(), side="right")
    return suffixes[_ranges(begins, ends)], np.repeat(np.arange(len(windows.keys)), ends - begins)


def _merged(begins: np.ndarray, ends: np.ndarray, borders: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching word ranges, but not across the borders between documents."""
    change = np.bincount(begins, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    inside = np.concatenate([[False], np.cumsum(change)[:n] > 0, [False]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    stops = np.flatnonzero(~inside[1:] & inside[:-1])
    cuts = borders[inside[borders] & inside[np.minimum(borders + 1, n + 1)]]
    return np.union1d(starts, cuts), np.union1d(stops, cuts)


def _search(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1), SHARD_BYTES):
            words = split_words(data, offsets, LETTERS_AND_DIGITS)
            places, found = search_shard(words.hashes, words.first, windows)
            docs = len(offsets) - 1
            starts, stops = _merged(places, places + windows.lengths[found], words.first, len(words.hashes))
            at = np.searchsorted(starts, words.first)
            base = np.repeat(words.first[:-1], np.diff(at))
            spans = pa.StructArray.from_arrays([pa.array((starts - base).astype(np.int32)), pa.array((stops - base).astype(np.int32))],
                                               names=["start", "end"])
            owner = np.searchsorted(words.first, places, side="right") - 1
            doc, window = np.unique(np.stack([owner, found]), axis=1)
            item = windows.owners[_ranges(windows.first_owner[window], windows.first_owner[window + 1])]
            doc = np.repeat(doc, windows.first_owner[window + 1] - windows.first_owner[window])
            doc, item = np.unique(np.stack([doc, item]), axis=1)
            items = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(docs + 1)).astype(np.int32)),
                                             pa.array(windows.item_ids[item], pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, docs), pa.array(np.diff(words.first)),
                 pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), spans), items], names=["id", "n_words", "spans", "items"])


def _covered(spans: Column) -> Column:
    """Number of words within at least one of several ranges."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("upto"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], state["upto"]))
        return F.struct((state["total"] + fresh).alias("total"), F.greatest(state["upto"], span["end"]).alias("upto"))

    return F.aggregate(F.array_sort(spans), start, add)["total"]


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All places where ten consecutive words of a benchmark item, or a whole shorter item, stand in a document.

    Returns per row of ``docs``: the id, ``n_words``, ``n_hit`` (words within a match), ``spans`` (the longest
    verbatim matches as ranges of word numbers; overlapping ones are joined) and ``items`` (sorted distinct ids, as
    text). Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z are lower-cased.

    NULL and empty texts have no words on either side and match nothing. Item ids that repeat count once; a NULL
    id counts as the empty text. The benchmark is measured first: up to ``block_bytes`` are searched for in one
    pass, and a larger one is dealt to as many passes as it takes.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = RESULT.format(source.schema["id"].dataType.simpleString())
    if blocks > 1:
        source = cut_lineage(source.select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("id"), "text"))
        schema = RESULT.format(source.schema["id"].dataType.simpleString())
    passes = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Windows([r["item"] for r in rows], [r["text"] for r in rows]))
        passes.append(source.mapInArrow(lambda batches, shared=shared: _search(batches, shared.value), schema))
    found = passes[0]
    if blocks > 1:
        for more in passes[1:]:
            found = found.union(more)
        found = found.groupBy("id").agg(
            F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.flatten(F.collect_list("items")).alias("items")).withColumn("id", F.col("id.id"))
    return found.select(F.col("id").alias(id_column), "n_words", _covered(F.col("spans")).alias("n_hit"),
                        F.array_sort("spans").alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each stored document stands in the stored benchmark, and in which items."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
