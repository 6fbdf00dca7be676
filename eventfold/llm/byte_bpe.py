"""Byte-level BPE encoding with a public rank file, and decoding back to the exact bytes.

A text is split into pre-tokens, each encoded on its own. Pre-tokens that are vocabulary entries are found by a
minimal perfect hash over the vocabulary. All others are merged pair by pair, lowest rank first, with a heap over
linked byte positions. Each worker remembers the pre-tokens that it met lately, as most come again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split before encoding; it belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pre-tokens that a worker remembers before it starts afresh, and the longest that it remembers.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary entries with their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, lines)}


class PerfectHash:
    """Gives each of n known keys its own slot from 0 to n - 1, by one displacement for about every two keys.

    Buckets of several keys, largest first, try displacements until all their keys fall on free slots. Buckets
    of one key then take the slots that are left, stored as negative numbers.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets: list[list[int]] = [[] for _ in range(max(self.size // 2, 1))]
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            buckets[h % len(buckets)].append(i)
        self.displacements = [0] * len(buckets)
        self.keys: list[bytes | None] = [None] * self.size
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for b in (b for b in order if len(buckets[b]) > 1):
            d = 0
            while True:
                slots = {self._slot(hashes[i], d) for i in buckets[b]}
                if len(slots) == len(buckets[b]) and all(self.keys[s] is None for s in slots):
                    break
                d += 1
            self.displacements[b] = d
            for i in buckets[b]:
                self.keys[self._slot(hashes[i], d)] = keys[i]
        free = iter([s for s, key in enumerate(self.keys) if key is None])
        for b in (b for b in order if len(buckets[b]) == 1):
            slot = next(free)
            self.displacements[b] = -slot - 1
            self.keys[slot] = keys[buckets[b][0]]

    def _slot(self, h: int, d: int) -> int:
        return (((h ^ (d * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 24) % self.size

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 if it isn't among the known ones."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displacements[h % len(self.displacements)]
        slot = self._slot(h, d) if d >= 0 else -d - 1
        return slot if self.keys[slot] == key else -1


class ByteBpe:
    """Encoder and decoder for one vocabulary. Ids travel packed, four little-endian bytes each."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.table = PerfectHash(list(ranks))
        self.packed = [ranks[key].to_bytes(4, "little") for key in self.table.keys]
        self.entries = [b""] * (max(ranks.values()) + 1)
        for entry, rank in ranks.items():
            self.entries[rank] = entry
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> bytes:
        """Packed ids of a pre-token that isn't in the vocabulary.

        Parts are linked by where they begin: ``ends[i]`` is the end of the part that begins at i, or 0 once it
        was swallowed. A heap gives the pair with the lowest rank, the leftmost first; a pair that has changed
        since it was put there is passed over.
        """
        rank, size = self.ranks.get, len(word)
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank(word[i: i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = ends[i]
            if not 0 < middle < size or ends[middle] != end:
                continue
            ends[i], ends[middle] = end, 0
            if end < size:
                before[end] = i
                if (r := rank(word[i: ends[end]])) is not None:
                    heapq.heappush(heap, (r, i, ends[end]))
            if i and (r := rank(word[before[i]: end])) is not None:
                heapq.heappush(heap, (r, before[i], end))
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[word[i: ends[i]]].to_bytes(4, "little"))
            i = ends[i]
        return b"".join(ids)

    def _look_up(self, token: str) -> bytes:
        word = token.encode()
        slot = self.table.find(word)
        packed = self.packed[slot] if slot >= 0 else self.merge(word)
        if len(token) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[token] = packed
        return packed

    def encode(self, text: str) -> bytes:
        known = self.known.get
        return b"".join([known(token) or self._look_up(token) for token in self.split(text)])

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.entries.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}


def _mapped(column: pa.Array, work, rows: int = 256) -> Iterator[tuple[int, pa.Array]]:
    """Apply ``work`` to every value, a few hundred rows at a time, so that results never pile up."""
    for row in range(0, len(column), rows):
        yield row, pa.array([work(x.as_py()) for x in column.slice(row, rows)], pa.binary())


def _apply(docs: DataFrame, spark: SparkSession, bpe: ByteBpe, source: str, out: str, method: str) -> DataFrame:
    shared = spark.sparkContext.broadcast(bpe)
    position, kept = docs.columns.index(source), [i for i, c in enumerate(docs.columns) if c != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = getattr(shared.value, method)
        empty = "" if method == "encode" else b""
        for batch in batches:
            for row, made in _mapped(batch.column(position), lambda x: work(x if x is not None else empty)):
                part = batch.slice(row, len(made))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), made],
                                                 names=[*(part.schema.names[i] for i in kept), out])

    schema = docs.select(*[docs[f"`{docs.columns[i]}`"] for i in kept], F.lit(b"").alias(out)).schema
    return docs.mapInArrow(run, schema)


def load_bpe(path: str | None = None) -> ByteBpe:
    """The encoder for a rank file, by default the many-language one in the folder that TOKENIZER_DIR names."""
    return ByteBpe(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def encode_texts(docs: DataFrame, bpe: ByteBpe, text_column: str = "text", out: str = "tokens") -> DataFrame:
    """Add the packed ids of every whole text as a binary column ``out``, replacing one of that name.

    Markers of special tokens are ordinary text. A NULL or empty text has no ids. Every text is encoded alone,
    so repeated rows, ties and other columns make no difference.
    """
    return _apply(docs, docs.sparkSession, bpe, text_column, out, "encode")


def decode_tokens(docs: DataFrame, bpe: ByteBpe, token_column: str = "tokens", out: str = "decoded") -> DataFrame:
    """Add the UTF-8 bytes that packed ids stand for as a binary column ``out``. NULL has no bytes."""
    return _apply(docs, docs.sparkSession, bpe, token_column, out, "decode")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of all stored documents, encoded and decoded again."""
    bpe = load_bpe()
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), bpe).drop("text")
    return decode_tokens(encoded, bpe).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
