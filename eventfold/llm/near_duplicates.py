"""Near-duplicate documents by circulant MinHash, with every link confirmed on whole shingle sets.

Texts are compared as sets of five-word shingles. Equal sets are one node of a graph from the start, so a
text copied a million times costs no more than one. Nodes that agree on four signature coordinates in a row
share a bucket. Comparing all pairs of a bucket would grow with its square, so each bucket's best connected
node is its hub and is compared with the others first. Nearly everything that belongs together is joined by
that; only nodes that stay outside their hub's component are then compared with the rest of the bucket, in
cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.components import connected_components
from eventfold.llm.words import BETWEEN_SPACES, mix, runs_of_words, split_words, text_chunks
from eventfold.operators.skew import salted_join
from eventfold.session import cut_lineage

SHINGLE_WORDS = 5
#: Linked texts share at least this many hundredths of the shingles that either has.
MIN_SHARE = 75
#: With 32 bands of 4 coordinates, a pair that shares 75 of 100 shingles meets in no band once in 190,000 times.
BANDS, BAND_SIZE = 32, 4
#: Shingles on each side of one cell of the last comparison.
CELL_SHINGLES = 500_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of several texts, joined, and where each text's set begins.

    A text with fewer words than a shingle has its whole sequence as the only one; without words, none.
    """
    words = split_words(data, offsets, BETWEEN_SPACES)
    shingles = runs_of_words(words.hashes, SHINGLE_WORDS)
    sets = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[begin: end - SHINGLE_WORDS + 1]))
        else:
            sets.append(runs_of_words(words.hashes[begin:end], end - begin)[:1] if end > begin else shingles[:0])
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 32-bit values, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def circulant_signatures(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """MinHash signatures of non-empty sets, one row each, from two permutations.

    The first permutation places a shingle on a ring of 2**32 places. Coordinate k shifts the ring by k places
    and takes the smallest value of the second permutation, so no further hash functions are needed.
    """
    places = mix(shingles).astype(np.uint32)
    out = np.empty((len(starts), length), dtype=np.uint32)
    for k in range(length):
        out[:, k] = np.minimum.reduceat(_second_permutation(places + np.uint32(k)), starts)
    return out


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for k in range(BAND_SIZE):
        keys = mix(keys + signatures[:, k::BAND_SIZE])
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the id of its shingle set, the set's size and its band keys. Without words: NULL, 0 and none."""
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            shingles, first = shingle_sets(data, offsets)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            nodes = np.zeros(len(sizes), dtype=np.uint64)
            keys = np.zeros(0, dtype=np.uint64)
            if len(full):
                nodes[full] = mix(np.add.reduceat(mix(shingles), first[full]) + sizes[full].astype(np.uint64))
                keys = _band_keys(circulant_signatures(shingles, first[full], BANDS * BAND_SIZE)).ravel()
            bands = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sizes)), pa.array(nodes.view(np.int64), mask=sizes == 0), pa.array(sizes), bands],
                names=["id", "node", "n_shingles", "bands"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column(0)):
            shingles, first = shingle_sets(data, offsets)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                nodes = mix(np.add.reduceat(mix(shingles), first[full]) + np.diff(first)[full].astype(np.uint64))
                sets = pa.ListArray.from_arrays(pa.array(np.append(first[full], first[-1]).astype(np.int32)),
                                                pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), sets], names=["node", "shingles"])


def _buckets(sketches: DataFrame) -> DataFrame:
    """(key, node) of every band bucket that holds two or more different sets."""
    keyed = sketches.where("node IS NOT NULL").groupBy("node").agg(F.first("bands").alias("bands")).select(
        "node", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("key")
    return cut_lineage(salted_join(keyed, shared, ["key"], "left_semi"))


def _hub_groups(buckets: DataFrame) -> DataFrame:
    """(hub, node): every node with the hub of each of its buckets, the hub itself included.

    The hub is the node that meets the most others over all buckets, which in a family of copies is the one
    closest to the original.
    """
    sizes = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    weights = salted_join(buckets, sizes, ["key"]).groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = buckets.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    return cut_lineage(salted_join(buckets, hubs, ["key"]).select("hub", "node").distinct())


def _hub_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between hubs and their nodes, confirmed on whole sets."""
    pairs = groups.where("hub <> node").join(sets, "node")
    # A hub can have a great many nodes. Neither side is an aggregate, so Spark splits such a partition itself.
    pairs = pairs.join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    union = F.size("shingles") + F.size("hub_shingles") - common
    return pairs.where(100 * common >= MIN_SHARE * union).select("hub", "node")


def _links_in_cell(cell: pa.Table) -> pa.Table:
    """Links between the askers of a cell and the nodes that answer there, one for each asker and component."""
    asks, labels = np.array(cell["asks"]), np.array(cell["label"])
    column = cell["shingles"].combine_chunks()
    sizes = np.array(column.value_lengths())
    known, ids = np.unique(np.array(column.flatten()), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    others = np.flatnonzero(np.array(cell["answers"]))
    left, right = [], []
    if len(others):
        theirs = np.concatenate([ids[first[j]: first[j + 1]] for j in others])
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        marked = np.zeros(len(known), dtype=np.int32)
        for i in np.flatnonzero(asks):
            own = ids[first[i]: first[i + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[theirs], starts)
            marked[own] = 0
            linked = (100 * common >= MIN_SHARE * (sizes[i] + sizes[others] - common)) & (labels[others] != labels[i])
            found = np.unique(labels[others[linked]])
            left += [labels[i]] * len(found)
            right += found.tolist()
    return pa.table({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})


def _remaining_links(groups: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    """Links between components that hubs did not show: (left, right) component labels.

    Members outside their hub's component ask all other members. Askers and members of a large group are dealt
    to a grid of cells, so that each pair meets in exactly one cell and no cell outgrows a task.
    """
    labelled = groups.join(components, "node", "left").select(
        "hub", "node", F.coalesce("component", "node").alias("label")).join(
        sets.select("node", F.size("shingles").alias("size")), "node")
    hub_labels = components.select(F.col("node").alias("hub"), F.col("component").alias("hub_label"))
    labelled = cut_lineage(labelled.join(hub_labels, "hub", "left").select(
        "hub", "node", "label", "size", (F.col("label") != F.coalesce("hub_label", "hub")).alias("outside")).where("hub <> node"))
    plan = labelled.groupBy("hub").agg(
        F.ceil(F.sum("size") / CELL_SHINGLES).cast("int").alias("columns"),
        F.ceil(F.sum(F.when(F.col("outside"), F.col("size"))) / CELL_SHINGLES).cast("int").alias("rows"),
        F.count(F.lit(1)).alias("members")).where("rows > 0 AND members > 1").drop("members")
    dealt = salted_join(labelled, plan, ["hub"])
    own_row, own_column = F.pmod(F.xxhash64("node"), "rows"), F.pmod(F.xxhash64("node"), "columns")
    asking = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda column: own_row * F.col("columns") + column)
    answering = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda row: row * F.col("columns") + own_column)
    placed = dealt.withColumn("cell", F.explode(F.when(F.col("outside"), F.array_union(asking, answering)).otherwise(answering)))
    placed = placed.select(
        "hub", "node", "label", "cell", (F.col("outside") & (F.floor(F.col("cell") / F.col("columns")) == own_row)).alias("asks"),
        (F.col("cell") % F.col("columns") == own_column).alias("answers"))
    cells = placed.join(sets, "node").groupBy("hub", "cell")
    return cells.applyInArrow(_links_in_cell, "left long, right long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that share at least 75 % of their five-word shingles, directly or through others.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id of the group)
    and ``kept`` (true for the row with that id). Words end at ASCII white space; A-Z are lower-cased.

    A NULL text or one without words has no shingles, is linked with nothing and is kept. Rows that repeat an
    id are one document and share its result. A NULL id is never the smallest of a group that has another.
    Other columns of ``docs`` are ignored, whatever their names. An empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = cut_lineage(source.mapInArrow(_sketches, f"id {id_type}, node long, n_shingles long, bands array<long>"))
    groups = _hub_groups(_buckets(sketches))
    smallest = sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("smallest"))
    wanted = smallest.join(groups.select("node").distinct(), "node").select(F.col("smallest").alias("wanted"))
    texts = source.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    sets = cut_lineage(texts.mapInArrow(_whole_sets, "node long, shingles array<long>").dropDuplicates(["node"]))
    components = cut_lineage(connected_components(_hub_links(groups, sets), "hub", "node"))
    joined = connected_components(_remaining_links(groups, sets, components), "left", "right").select(
        F.col("node").alias("label"), F.col("component").alias("joined"))
    labelled = smallest.join(components, "node", "left").select(
        "node", "smallest", F.coalesce("component", "node").alias("label"))
    labelled = salted_join(labelled, joined, ["label"], "left").select(
        "node", "smallest", F.coalesce("joined", "label").alias("label"))
    named = salted_join(labelled, labelled.groupBy("label").agg(F.min("smallest").alias("component_id")), ["label"])
    out = salted_join(sketches.select("id", "node", "n_shingles"), named.select("node", "component_id"), ["node"], "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
