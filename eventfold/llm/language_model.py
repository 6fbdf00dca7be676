"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

A word's probability has two factors: that of its class among 64, and that of the word within its class. A word's
class follows from its last two bytes, so words never seen have one as well. Both factors start from plain counts and
are multiplied by the weights of the features that hold: the last word, the last word with the one before it (n-grams),
and the last word with the third last (skipping one). Every context seen in training has weights of its own, so the
model grows with the corpus.

No task holds all weights. Spark sends each word to the task that owns the word before it; there the weights of these
contexts are trained by gradient steps on sparse arrays, and all texts are scored with them. Words that follow a very
frequent one are spread by the words further back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.words import BETWEEN_SPACES, mix, split_words, text_chunks
from eventfold.session import cut_lineage

CLASSES = 64
#: Endings with a class of their own; other endings share the classes after them, and the last class is the end's.
OWN_CLASSES = 47
END = CLASSES - 1
#: Words in context that one task trains on and scores at once, and words gathered before they are sent there.
GROUP_WORDS, SENT_WORDS = 1 << 20, 1 << 20
#: Words whose texts one task sums up at once. Groups return at most one sum for each word.
RANGE_WORDS = 1 << 22
#: Gradient steps, in turn for the weights of the last word and of the longer contexts.
STEPS = 4
#: Taken off every count that a weight is trained to meet, so that rare features don't take all the probability.
DISCOUNT = 0.75
#: Frequent words whose counts every task holds. Counts of the others are joined.
HEAD_WORDS = 1 << 19
SMOOTHING = 0.1
#: Numbers of words without a held count begin here; the one before stands for the place before a text.
UNHELD = 1 << 31
_END_HASH, _END_ENDING = np.uint64(0x656E64), 65536


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all tokens of several texts, each closed by an end token, and where texts begin."""
    words = split_words(data, offsets, BETWEEN_SPACES)
    first = words.first + np.arange(len(words.first))
    places = np.arange(len(words.hashes)) + words.text_of_word()
    hashes = np.full(first[-1], _END_HASH, dtype=np.uint64)
    endings = np.full(first[-1], _END_ENDING, dtype=np.int64)
    hashes[places] = words.hashes
    if len(places):
        last = data[words.ends - 1].astype(np.int64)
        before = np.where(words.ends - words.starts > 1, data[np.maximum(words.ends - 2, 0)], 0)
        endings[places] = _lower(last) << 8 | _lower(before)
    return hashes, endings, first


def _lower(codes: np.ndarray) -> np.ndarray:
    return codes + 32 * ((codes >= 65) & (codes <= 90))


class WordCounts:
    """Totals of the training corpus, the classes of endings and the counts of its most frequent words."""

    def __init__(self, counts: DataFrame):
        per_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
        endings, n, words = (np.array(per_ending[c], dtype=np.int64) for c in ("ending", "n", "words"))
        self.tokens, self.words = int(n.sum()), int(words.sum())
        self.classes = OWN_CLASSES + np.arange(_END_ENDING + 1) % (END - OWN_CLASSES)
        usual = endings[np.lexsort((endings, -n))]
        self.classes[usual[usual != _END_ENDING][:OWN_CLASSES]] = np.arange(min(OWN_CLASSES, (usual != _END_ENDING).sum()))
        self.classes[_END_ENDING] = END
        in_class = lambda x: np.bincount(self.classes[endings], x, CLASSES)
        self.class_weight = in_class(n) + SMOOTHING * (in_class(words) + 1)
        # Words by the power of two below their count: some sixty rows that give the lowest count still held by all tasks.
        powers = {r["power"]: r["words"] for r in counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("words")).collect()}
        held, power = 0, max(powers, default=0) + 1
        while power > 0 and held + powers.get(power - 1, 0) <= HEAD_WORDS:
            power -= 1
            held += powers.get(power, 0)
        self.least = 2**power
        head = counts.where(F.col("n") >= self.least).select("word", "ending", "n").toArrow()
        hashes, n = np.array(head["word"], dtype=np.int64).view(np.uint64), np.array(head["n"], dtype=np.float64)
        order = np.argsort(hashes)
        self.head, self.head_weight = hashes[order], n[order] + SMOOTHING
        # The held words by falling count, with their weights and classes.
        usual = np.argsort(-self.head_weight, kind="stable")
        self.rank = np.empty(len(usual), dtype=np.uint32)
        self.rank[usual] = np.arange(len(usual))
        owners = self.classes[np.array(head["ending"], dtype=np.int64)[order]]
        self.ranked_weight, self.ranked_class = self.head_weight[usual], owners[usual]
        # Within the model, a class's words that aren't held, and one never seen, share what the held ones leave.
        left = self.class_weight - np.bincount(owners, self.head_weight, CLASSES)
        self.rest_weight = np.maximum(left, SMOOTHING) / (in_class(words) - np.bincount(owners, minlength=CLASSES) + 1)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each word stands among the held ones, or -1."""
        if not len(self.head):
            return np.full(len(hashes), -1)
        near = np.minimum(np.searchsorted(self.head, hashes), len(self.head) - 1)
        return np.where(self.head[near] == hashes, near, -1)

    def codes(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """A number of 32 bits for each word: its rank among the held ones, or above them 25 bits of its hash and its class."""
        place = self.places(hashes)
        codes = (hashes >> np.uint64(39) << np.uint64(6)).astype(np.uint32) | self.classes[endings].astype(np.uint32) | np.uint32(UNHELD)
        codes[place >= 0] = self.rank[place[place >= 0]]
        return codes


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every distinct token of the corpus, as a hash, with its ending and count. Counted within each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0), 1 << 20):
                hashes, endings, _ = _tokens(data, offsets)
                words, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[at]), pa.array(n)], names=["word", "ending", "n"])

    found = docs.select(text_column).mapInArrow(count, "word long, ending long, n long")
    return cut_lineage(found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key, and the number of the key at every place."""
    order = np.argsort(keys)
    ordered = keys[order]
    fresh = np.append(np.ones(min(len(keys), 1), dtype=bool), ordered[1:] != ordered[:-1])
    number = np.empty(len(keys), dtype=np.int64)
    number[order] = np.cumsum(fresh) - 1
    return order[fresh], number


def context_gain(last: np.ndarray, longer: np.ndarray, outcome: np.ndarray, base: np.ndarray, trains: np.ndarray) -> np.ndarray:
    """Train a maximum-entropy model on the places where ``trains`` is 1; how much it adds to log ``base`` at every place.

    Keys are whole numbers, those of ``longer`` and ``outcome`` below 2**32. Places in the order of ``last`` are worked on fastest.
    ``base`` is the outcome's probability without context, and may depend on ``last`` too. An outcome has a weight for
    ``last`` and one for ``last`` with ``longer`` if it was seen there in training; all others share the rest. A weight's
    gradient is its wanted count less the count that the model expects. Each step goes as far along it as would make the
    two equal, against those of the rest, if all else stood still. The wanted count is the one seen less a discount, and what
    all discounts of a context add up to is dealt out by the probabilities of the shorter context.
    """
    first_short, short = _groups(last)
    first_long, long = _groups(short << 32 | longer)
    first_one, one = _groups(short << 32 | outcome)
    first_two, two = _groups(long << 32 | outcome)
    short_of_long, short_of_one, long_of_two, one_of_two = short[first_long], short[first_one], long[first_two], one[first_two]
    start = base[first_one]
    uses = np.bincount(long, trains, len(first_long))
    count_one, count_two = np.bincount(one, trains, len(first_one)), np.bincount(two, trains, len(first_two))
    seen_one, seen_two = np.flatnonzero(count_one), np.flatnonzero(count_two)
    spare_short = DISCOUNT * np.bincount(short_of_one[seen_one], minlength=len(first_short))
    spare_long = DISCOUNT * np.bincount(long_of_two[seen_two], minlength=len(first_long))
    for_one, for_two = np.zeros(len(first_one)), np.zeros(len(first_two))
    for step in range(STEPS + 1):
        mass = start * np.exp(for_one)
        total_short = 1 + np.bincount(short_of_one, mass - start, len(first_short))
        extra = mass[one_of_two] * np.expm1(for_two)
        total = np.maximum(total_short[short_of_long] + np.bincount(long_of_two, extra, len(first_long)), 1e-12)
        if step == STEPS:
            return for_one[one] + for_two[two] - np.log(total)[long]
        rate = uses / total
        if step % 2 == 0:
            rates = np.bincount(short_of_long, rate, len(first_short))
            expected = mass * rates[short_of_one] + np.bincount(one_of_two, extra * rate[long_of_two], len(first_one))
            at, owner = seen_one, short_of_one[seen_one]
            wanted = count_one[at] - DISCOUNT + spare_short[owner] * start[at]
            for_one[at] += np.log(wanted / expected[at] * rates[owner] / spare_short[owner])
        else:
            at, owner = seen_two, long_of_two[seen_two]
            whole = total_short[short_of_long[owner]]
            now = mass[one_of_two[at]]
            wanted = count_two[at] - DISCOUNT + spare_long[owner] * now / whole
            for_two[at] += np.log(wanted / (now + extra[at]) * whole / spare_long[owner])


_PIECES = pa.schema([("group", pa.int64()), ("n_texts", pa.int64()), ("n_words", pa.int64()),
                     ("texts", pa.binary()), ("lengths", pa.binary()), ("words", pa.binary())])


def _packed(values: np.ndarray) -> pa.Buffer:
    """Numbers as compressed bytes, all first bytes before all second ones: the high bytes of small numbers take no room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.Codec("zstd", 1).compress(planes)


def _unpacked(column: pa.ChunkedArray, sizes: list[int], kind: np.dtype | type) -> np.ndarray:
    """Numbers, or rows of them, from packed pieces that hold ``sizes`` each."""
    codec, kind = pa.Codec("zstd"), np.dtype(kind)
    pieces = [np.frombuffer(codec.decompress(piece.as_buffer(), size * kind.itemsize), np.uint8) for piece, size in zip(column, sizes)]
    planes = np.concatenate([piece.reshape(kind.itemsize, -1).T for piece in pieces])
    return np.ascontiguousarray(planes).view(kind.base).reshape(-1, *kind.shape)


def _words_in_context(batches: Iterator[pa.RecordBatch], counts: WordCounts, groups: int) -> Iterator[pa.RecordBatch]:
    """Every word but a text's first, with the three before it, by the group that owns its context.

    A piece holds many words of one group: the keys of their texts, for each text twice the number of its words plus
    whether it trains the model, and the words' numbers.
    """
    frequent = int((counts.ranked_weight > GROUP_WORDS / 2).sum())
    waiting, size = [], 0

    def pieces() -> Iterator[pa.RecordBatch]:
        group, text, trains, words = (np.concatenate(c) for c in zip(*waiting))
        order = np.argsort(group, kind="stable")
        group, text, trains, words = group[order], text[order], trains[order], words[order]
        fresh = np.append(True, group[1:] != group[:-1])
        runs = np.flatnonzero(fresh | np.append(True, text[1:] != text[:-1]))
        lengths = np.diff(np.append(runs, len(group))) * 2 + trains[runs]
        starts = np.flatnonzero(fresh)
        ends, run_at = np.append(starts[1:], len(group)), np.append(np.searchsorted(runs, starts), len(runs))
        for i, (start, end) in enumerate(zip(starts, ends)):
            own = slice(run_at[i], run_at[i + 1])
            yield pa.RecordBatch.from_pydict({
                "group": [int(group[start])], "n_texts": [own.stop - own.start], "n_words": [end - start], "texts": [text[runs[own]].tobytes()],
                "lengths": [_packed(lengths[own]).to_pybytes()], "words": [_packed(words[start:end]).to_pybytes()]}, _PIECES)

    for batch in batches:
        keys, trains = np.array(batch.column(0)), np.array(batch.column(1)).astype(np.int64)
        for row, data, offsets in text_chunks(batch.column(2)):
            hashes, endings, first = _tokens(data, offsets)
            text = np.repeat(np.arange(len(first) - 1), np.diff(first)) + row
            place = np.arange(len(hashes)) - first[text - row]
            codes = counts.codes(hashes, endings)
            at = np.flatnonzero(place)
            words = np.stack([codes[at], *(np.where(place[at] >= k, codes[at - k], np.uint32(UNHELD - 1)) for k in (1, 2, 3))], axis=1)
            owner, crowded = mix(words[:, 1].astype(np.uint64)), words[:, 1] < frequent
            for further in (words[:, 2], words[:, 3], place[at]):
                owner = np.where(crowded, mix(owner + further.astype(np.uint64)), owner)
                crowded &= further < frequent
            waiting.append(((owner % np.uint64(groups)).astype(np.int64), keys[text[at]], trains[text[at]], words))
            size += len(at)
            if size >= SENT_WORDS:
                yield from pieces()
                waiting, size = [], 0
    if size:
        yield from pieces()


def _gain_by_text(group: pa.Table, counts: WordCounts, ranges: int) -> pa.Table:
    """Train the contexts of one group; what they add to each text's log10 probability, in one piece for each range of texts."""
    texts = np.frombuffer(b"".join(group["texts"].to_pylist()), np.uint64)
    lengths = _unpacked(group["lengths"], group["n_texts"].to_pylist(), np.int64)
    words = _unpacked(group["words"], group["n_words"].to_pylist(), np.dtype((np.uint32, 4)))
    lengths, trains = lengths >> 1, np.repeat((lengths & 1).astype(np.float64), lengths >> 1)
    order = np.argsort(words[:, 1])
    word, last, second, third = words[order].T.astype(np.int64)
    trains = trains[order]
    held = word < UNHELD
    classes = word & 63
    classes[held] = counts.ranked_class[word[held]]
    weight = counts.rest_weight[classes]
    weight[held] = counts.ranked_weight[word[held]]
    class_weight = counts.class_weight[classes]
    gain = np.empty(len(word))
    gain[order] = (context_gain(last, third, classes, class_weight / counts.class_weight.sum(), trains)
                   + context_gain(last << 6 | classes, second, word, weight / class_weight, trains))
    begins = np.concatenate([[0], np.cumsum(lengths[:-1])])
    keys, at = np.unique(texts, return_inverse=True)
    n_words = np.bincount(at, lengths).astype(np.uint32)
    context = (np.bincount(at, np.add.reduceat(gain, begins)) / np.log(10)).astype(np.float32)
    in_range = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, in_range[1:] != in_range[:-1]))
    pieces = [slice(start, end) for start, end in zip(starts, np.append(starts[1:], len(keys)))]
    packed = lambda values: pa.array([_packed(values[piece]).to_pybytes() for piece in pieces], pa.binary())
    return pa.table({"range": in_range[starts], "n_texts": [piece.stop - piece.start for piece in pieces],
                     "texts": packed(keys), "words": packed(n_words), "context": packed(context)})


def _sum_by_text(pieces: pa.Table) -> pa.Table:
    """What all groups together add to each text of one range, for each of its words."""
    sizes = pieces["n_texts"].to_pylist()
    keys, at = np.unique(_unpacked(pieces["texts"], sizes, np.uint64), return_inverse=True)
    context = np.bincount(at, _unpacked(pieces["context"], sizes, np.float32)) / np.bincount(at, _unpacked(pieces["words"], sizes, np.uint32))
    return pa.table({"text": keys.view(np.int64), "context": context})


def _score(batches: Iterator[pa.RecordBatch], counts: WordCounts) -> Iterator[pa.RecordBatch]:
    """Per text: tokens, those with a held count, the sum of their logarithms, the model's start, and the words left to look up."""
    usual, rest = np.log10(counts.head_weight), np.log10(counts.rest_weight)
    total_weight = np.log10(counts.class_weight.sum())
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(2)):
            hashes, endings, first = _tokens(data, offsets)
            place = counts.places(hashes)
            held = place >= 0
            logs = np.zeros(len(hashes))
            logs[held] = usual[place[held]]
            start = np.where(held, logs, rest[counts.classes[endings]]) - total_weight
            total = lambda x: np.add.reduceat(x, first[:-1])
            missing = np.concatenate([[0], np.cumsum(total((~held).astype(np.int64)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(first) - 1), batch.column(1).slice(row, len(first) - 1), pa.array(np.diff(first)),
                 pa.array(total(held.astype(np.int64))), pa.array(total(logs)), pa.array(total(start)),
                 pa.ListArray.from_arrays(pa.array(missing), pa.array(hashes[~held].view(np.int64)))],
                names=["id", "text", "n_tokens", "held", "logs", "start", "rest"])


def score_texts(docs: DataFrame, trains: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the texts where ``trains`` holds.

    Returns the id, ``n_tokens``, ``n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (by smoothed word counts alone) and ``score`` (by the model). Words end at ASCII white space,
    A-Z are lower-cased, and every text is closed by one end token, which is all that NULL and empty texts have.
    Repeated rows are scored alike, and each counts in training. Without training texts no word is known. A text's
    first word has no context. Other columns of ``docs`` are ignored. A text is split into words as a whole, so a task's
    memory grows with its longest text.
    """
    spark = docs.sparkSession
    learns = F.coalesce(trains, F.lit(False))
    table = count_words(docs.where(learns), text_column)
    counts = WordCounts(table)
    shared = spark.sparkContext.broadcast(counts)
    key = F.xxhash64(F.col(id_column), F.col(text_column), learns)
    source = docs.select(F.col(id_column).alias("id"), key.alias("key"), F.col(text_column).alias("text"), learns.alias("learns"))
    kind = source.schema["id"].dataType.simpleString()
    scored = cut_lineage(source.select("id", "key", "text").mapInArrow(
        lambda batches: _score(batches, shared.value),
        f"id {kind}, text long, n_tokens long, held long, logs double, start double, rest array<long>").withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rest").alias("word")).join(table.where(F.col("n") < counts.least), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"))

    tokens = int(scored.agg(F.sum("n_tokens")).first()[0] or 0)
    groups, ranges = tokens // GROUP_WORDS + 1, tokens // RANGE_WORDS + 1
    sent = source.select("key", "learns", "text").mapInArrow(
        lambda batches: _words_in_context(batches, shared.value, groups),
        "group long, n_texts long, n_words long, texts binary, lengths binary, words binary")
    found = sent.groupBy("group").applyInArrow(
        lambda group: _gain_by_text(group, shared.value, ranges), "range long, n_texts long, texts binary, words binary, context binary")
    # Equal rows share a key, and so their sums: each gets its part by the number of words.
    found = found.groupBy("range").applyInArrow(_sum_by_text, "text long, context double")

    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    base = float(np.log10(counts.tokens + SMOOTHING * (counts.words + 1)))
    return scored.join(rare, "row", "left").join(found, "text", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("held") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * base).alias("base_score"),
        (F.col("start") + F.coalesce("context", F.lit(0.0)) * (F.col("n_tokens") - 1)).alias("score"))


def held_out(id_column: str = "doc_id") -> Column:
    """The tenth of the documents that the model isn't trained on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 10 == 0, F.lit(False))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all stored documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
