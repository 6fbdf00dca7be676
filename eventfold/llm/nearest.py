"""Approximate nearest neighbours by multi-probe hashing on random projections.

Each table cuts space into cells along a few random directions (normal, and so 2-stable). A query visits its own
cell and then its neighbours, in the order in which they are likeliest to hold what lies close to it. What the
tables turn up is merged and ranked by exact inner products. How many cells are visited is fitted on a sample.

Vectors are dealt to blocks that each hold tables of their own, and the queries come to every block in blocks as
well. No task depends on how vectors cluster: a cell that holds a third of them is spread over all blocks.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


NEIGHBOURS = 20
TABLES, DIRECTIONS, CELL_WIDTH = 12, 6, 2.0
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
#: Vectors and queries on which the number of visited cells is fitted, and the share of neighbours to be found there.
SAMPLE_VECTORS, SAMPLE_QUERIES, WANTED_RECALL = 8192, 200, 0.95


class ProbedTables:
    """Random directions, and the number of cells that a query visits in each table."""

    def __init__(self, dimension: int, longest: float, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.directions = rng.normal(size=(TABLES, dimension + 1, DIRECTIONS)) * np.sqrt(dimension)
        self.offsets = rng.uniform(0, CELL_WIDTH, (TABLES, DIRECTIONS))
        self.moves = np.array(list(product((0, -1, 1), repeat=DIRECTIONS)))
        self.probes = len(self.moves)

    def _places(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Positions in cell widths. One more coordinate makes all vectors equally long, so that the largest inner
        product is the smallest distance."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        scaled = vectors / (lengths if queries else self.longest)
        rest = np.zeros_like(lengths) if queries else np.sqrt(np.maximum(1 - (lengths / self.longest) ** 2, 0))
        points = np.hstack([scaled, rest])
        return (np.einsum("nd,tdk->tnk", points, self.directions, optimize=True) / np.sqrt(points.shape[1] - 1)
                + self.offsets[:, None]) / CELL_WIDTH

    @staticmethod
    def _codes(cells: np.ndarray) -> np.ndarray:
        return cells.astype(np.int64) @ (1009 ** np.arange(DIRECTIONS, dtype=np.int64))

    def candidates(self, vectors: np.ndarray, queries: np.ndarray, probes: int | None = None):
        """For each query in turn, which vectors lie in a cell that it visits in any table."""
        tables = [np.unique(self._codes(np.floor(p)), return_inverse=True) for p in self._places(vectors, False)]
        places = self._places(queries, True)
        within = places - np.floor(places)
        order = []
        for t in range(TABLES):
            risk = np.stack([np.zeros_like(within[t]), (1 - within[t]) ** 2, within[t] ** 2], axis=2)  # by move: 0, 1, -1
            total = sum(risk[:, k, self.moves[:, k]] for k in range(DIRECTIONS))
            first = np.argsort(total, axis=1, kind="stable")[:, : probes or self.probes]
            order.append(self._codes(np.floor(places[t]))[:, None] + self._codes(self.moves)[first])
        for i in range(len(queries)):
            found = np.zeros(len(vectors), dtype=bool)
            for (codes, cell_of), wanted in zip(tables, order):
                near = np.minimum(np.searchsorted(codes, wanted[i]), len(codes) - 1)
                visited = np.zeros(len(codes), dtype=bool)
                visited[near[codes[near] == wanted[i]]] = True
                found |= visited[cell_of]
            yield found

    def fit(self, vectors: np.ndarray, k: int) -> None:
        """Visit the fewest cells that find the wanted share of the sample's true neighbours."""
        queries = vectors[:SAMPLE_QUERIES]
        scores = queries @ vectors.T
        scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
        true = np.argsort(-scores, axis=1, kind="stable")[:, : min(k, len(vectors) - 1)]
        probes = 1
        while true.size and probes < len(self.moves):
            found = np.mean([mask[row].mean() for mask, row in zip(self.candidates(vectors, queries, probes), true)])
            if found >= WANTED_RECALL:
                break
            probes += max(probes // 2, 1)
        self.probes = min(probes, len(self.moves))


def _best(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of the found vectors by exact inner product, ties to the smaller id."""
    rows = np.flatnonzero(found & (ids != own))
    if len(rows) < k:  # too little in the visited cells: take in the rest of the block
        rows = np.flatnonzero(ids != own)
    rough = vectors[rows] @ query
    if len(rows) > k:
        close = np.partition(rough, len(rough) - k)[len(rough) - k]
        rows = rows[rough >= close - 1e-9 * max(abs(close), 1e-300) - 1e-12]
    # Summed row by row, so that equal vectors get equal scores wherever they stand.
    exact = (vectors[rows] * query).sum(axis=1)
    order = np.lexsort((ids[rows], -exact))[:k]
    return ids[rows[order]], exact[order]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors found with the largest inner product for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the id of the neighbour and ``score``, in double precision. Every
    other row is searched; a query never finds its own id. With fewer vectors than ``k``, all of them come back. Vectors that are NULL, zero, or hold NULL or non-finite numbers take no part, nor do those whose
    dimension isn't the most common one. A table without usable vectors gives an empty result.
    """
    spark = table.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("id").isNotNull() & _usable(F.col("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries"), F.max(length).alias("longest")).orderBy(F.desc("rows"), "size").first()
    result = f"query_id long, {id_column} long, score double"
    if sizes is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    rows = rows.where(F.size("vector") == sizes["size"])
    tables = ProbedTables(sizes["size"], sizes["longest"])
    sample = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_VECTORS).toArrow()
    tables.fit(np.array(sample["vector"].combine_chunks().flatten()).reshape(len(sample), -1), k)
    shared = spark.sparkContext.broadcast(tables)

    def search(block: pa.Table) -> pa.Table:
        asks = np.array(block["asks"])
        ids = np.array(block["id"])
        vectors = np.array(block["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
        queries, data = np.flatnonzero(asks), np.flatnonzero(~asks)
        found = [(np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(data):
            searched, searched_ids = vectors[data], ids[data]
            masks = shared.value.candidates(searched, vectors[queries])
            found = [_best(searched, searched_ids, vectors[q], ids[q], mask, k) for q, mask in zip(queries, masks)]
        askers = np.repeat(ids[queries], [len(f[0]) for f in found]) if len(queries) and len(data) else found[0][0]
        return pa.table({"query_id": askers, id_column: np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])})

    across, down = -(-sizes["rows"] // BLOCK_VECTORS), max(-(-sizes["queries"] // BLOCK_QUERIES), 1)
    place = F.xxhash64("id")
    data = rows.select("id", "vector", F.lit(False).alias("asks"), F.pmod(place, F.lit(across)).cast("int").alias("column"),
                       F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("row"))
    queries = rows.where("asks").select("id", "vector", "asks", F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("column"),
                                        F.pmod(place, F.lit(down)).cast("int").alias("row"))
    found = data.union(queries).groupBy("column", "row").applyInArrow(search, result)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth stored vector."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
