"""Text operators on small rows, compared with plain Python. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from eventfold.llm import byte_bpe, contamination, language, language_model, near_duplicates, quality, sharding
from eventfold.llm.words import BETWEEN_SPACES, split_words, text_chunks

SCHEMA = "doc_id long, text string, lang string, n_words string, id string, row string"
ODD_TEXTS = [None, "", " \t\n", "a", "A b", "ß", "12 !?", "\x00x\x0by", "x" * 70_000, "same words here again " * 4_000]


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def sentence(rng: random.Random, n: int, size: int = 300) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, exact copies, and a family of copies with more and more changed words."""
    rng = random.Random(4)
    base = sentence(rng, 120)
    family = []
    for changes in [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, 8, 9] * 4:
        copy = list(base)
        for place in rng.sample(range(120), changes):
            copy[place] = f"new{rng.randrange(10**6)}"
        family.append(" ".join(copy))
    return ODD_TEXTS * 2 + family + [" ".join(sentence(rng, rng.randrange(1, 60))) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with clashing extra columns; the last rows repeat the first."""
    rows = [(i, t, "en", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_are_split_and_told_apart_like_plain_text(texts):
    import pyarrow as pa

    seen = {}
    for row, data, offsets in text_chunks(pa.array(texts), 500):
        found = split_words(data, offsets, BETWEEN_SPACES)
        for i in range(len(offsets) - 1):
            hashes = found.hashes[found.first[i]: found.first[i + 1]].tolist()
            expected = words_of(texts[row + i])
            assert len(hashes) == len(expected)
            for word, value in zip(expected, hashes):
                assert seen.setdefault(value, word) == word
    assert len(seen) == len(set(seen.values()))


def components_by_hand(texts: list[str | None]) -> list[int]:
    sets = []
    for text in texts:
        words = words_of(text)
        sets.append({tuple(words[i: i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_near_duplicates_match_comparing_all_pairs(docs, texts, monkeypatch):
    expected = components_by_hand(texts)
    for cell in (near_duplicates.CELL_SHINGLES, 300):
        monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", cell)
        found = near_duplicates.near_duplicates(docs).collect()
        assert len(found) == len(texts) + 3
        assert {(r.doc_id, r.component_id, r.kept) for r in found} == {(i, c, i == c) for i, c in enumerate(expected)}


def test_links_that_the_hub_does_not_show_are_found_in_cells():
    import pyarrow as pa

    sets = [list(range(100)), list(range(10, 110)), list(range(500, 600))]
    cell = pa.table({"label": [1, 2, 3], "asks": [False, True, True], "answers": [True, True, True], "shingles": sets})
    assert near_duplicates._links_in_cell(cell).to_pylist() == [{"left": 2, "right": 1}]


def test_empty_tables_give_empty_results(empty, spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert sharding.assign_shards(empty).count() == 0
    assert contamination.find_passages(empty, benchmark).count() == 0
    assert language.identify_language(empty, language.train(empty)).count() == 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert quality.rate_documents(empty, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    assert byte_bpe.encode_texts(empty, byte_bpe.load_bpe()).count() == 0


def test_shards_number_their_rows_and_grow_into_the_new_one(docs, texts):
    rows = sharding.assign_shards(docs, 5).collect()
    assert len(rows) == len(texts) + 3
    slots = collections.defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 5)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_keys_spread_evenly_over_few_and_many_shards(spark):
    keys = spark.range(20_000)
    for shards in (1, 7, 100):
        counts = [r["count"] for r in keys.groupBy(sharding.jump_shard(F.col("id"), shards)).count().collect()]
        assert len(counts) == shards and max(counts) < 1.5 * 20_000 / shards
    moved = keys.select(sharding.jump_shard(F.col("id"), 99).alias("a"), sharding.jump_shard(F.col("id"), 100).alias("b")).where("a <> b")
    assert {r.b for r in moved.select("b").distinct().collect()} == {99} and 100 < moved.count() < 320


def test_byte_bpe_equals_a_reference_encoder_and_comes_back(docs, texts):
    bpe = byte_bpe.load_bpe()
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, bpe)
    for r in byte_bpe.decode_tokens(encoded, bpe).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    for text in ("it's <|endoftext|> 'Tis l'été　漢字 🙂\r\n\n  x", "  ", "'s's", "日本語" * 50):
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == plain.encode_ordinary(text)


def test_the_perfect_hash_gives_every_key_a_slot_of_its_own():
    keys = [f"key{i}".encode() for i in range(2_000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.find(k) for k in keys) == list(range(2_000))
    assert table.find(b"other") == -1


def test_contamination_equals_looking_up_every_window(spark):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    rng = random.Random(2)
    items = [(1, " ".join(sentence(rng, 30))), (2, "Short Item"), (10, "one"), (3, None), (4, "..."), (None, "ein Über-Maß"),
             (5, " ".join(sentence(rng, 10)))]
    items.append((6, items[0][1]))
    long = words_of(items[0][1], pattern)
    texts = [None, "", "short", "a short, ITEM!", " ".join(long[3:12]), " ".join(long[3:13]), "x " + " ".join(long) + " one " + " ".join(long[:15]),
             "das Über maß", "ein über maß ein", " ".join(sentence(rng, 500) + long[-10:]), "short item " * 3_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    windows = collections.defaultdict(set)
    for item, text in items:
        words = words_of(text, pattern)
        width = min(10, len(words))
        for i in range(len(words) - width + 1 if width else 0):
            windows[tuple(words[i: i + width])].add("" if item is None else str(item))
    expected = {}
    for i, text in enumerate(texts):
        words = words_of(text, pattern)
        hit, found = set(), set()
        for width in {len(w) for w in windows}:
            for at in range(len(words) - width + 1):
                if owners := windows.get(tuple(words[at: at + width])):
                    hit |= set(range(at, at + width))
                    found |= owners
        expected[i] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (contamination.BLOCK_BYTES, 100):
        found = contamination.find_passages(docs, benchmark, block_bytes=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected


def test_language_model_counts_exactly_and_beats_word_counts(spark, monkeypatch):
    rng = random.Random(1)
    # Two made-up languages: which one a text is in shows in every word.
    rows = [(i, " ".join(f"{'ab' if i % 2 else 'cd'}{rng.randrange(60)}{'en' if i % 2 else 'os'}" for _ in range(80))) for i in range(300)]
    rows += [(300 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    counts = collections.Counter(w for i, t in rows if i % 10 for w in [*words_of(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for held in (language_model.HEAD_WORDS, 8):
        monkeypatch.setattr(language_model, "HEAD_WORDS", held)
        better = 0
        for r in language_model.score_texts(docs, F.expr("doc_id % 10 <> 0")).collect():
            tokens = [*words_of(dict(rows)[r.doc_id]), None]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
            assert r.base_score == pytest.approx(base, rel=1e-6)
            assert r.score < 0
            better += r.doc_id < 300 and r.doc_id % 10 == 0 and r.score > r.base_score
        assert better == 30


def test_language_model_gives_probabilities_that_sum_to_one():
    rng = np.random.default_rng(5)
    last, longer, outcome = rng.integers(0, 4, 900), rng.integers(0, 3, 900), rng.integers(0, 5, 900)
    outcome = np.where(rng.random(900) < 0.7, (last + longer) % 5, outcome)  # context tells most outcomes
    # Ask for all six outcomes, the last never seen, in every context, two of them never seen either.
    asked = np.array([(a, b, w) for a in range(5) for b in range(4) for w in range(6)])
    columns = [np.concatenate(c) for c in zip((last, longer, outcome), asked.T)]
    base = np.array([0.3, 0.3, 0.2, 0.1, 0.05, 0.05])
    trains = np.repeat([1.0, 0.0], [900, len(asked)])
    start = base[columns[2]]
    found = (start * np.exp(language_model.context_gain(*columns, start, trains)))[900:].reshape(5, 4, 6)
    assert found.sum(axis=2) == pytest.approx(np.ones((5, 4)))
    assert found[4] == pytest.approx(np.tile(base, (4, 1)))  # a context never seen adds nothing
    for a in range(4):
        for b in range(3):
            here = (last == a) & (longer == b)
            shares = np.bincount(outcome[here], minlength=6) / here.sum()
            assert np.abs(found[a, b] - shares).max() < 0.05


def test_language_model_scores_repeated_rows_alike_in_any_number_of_groups(spark, monkeypatch):
    rng = random.Random(9)
    texts = [" ".join(sentence(rng, 60, 30)) for _ in range(40)] + ["again " * 500, None]
    rows = [(i % 42, texts[i % 42], "x", 1, "id", "row") for i in range(84)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for size in (language_model.GROUP_WORDS, 500):
        monkeypatch.setattr(language_model, "GROUP_WORDS", size)
        monkeypatch.setattr(language_model, "RANGE_WORDS", 4 * size)
        found = collections.defaultdict(list)
        for r in language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect():
            found[r.doc_id].append(r.score)
        assert all(len(s) == 2 and s[0] == pytest.approx(s[1]) and s[0] < 0 for s in found.values())
        assert found[40][0] > -500  # a word that always follows itself is all but certain


def test_language_sample_stays_small_without_ids(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language.ByteNetwork, "fit", lambda self, windows, labels: seen.append(len(windows)))
    monkeypatch.setattr(language.ByteNetwork, "compile", lambda self: None)
    monkeypatch.setattr(language, "WINDOWS_PER_LANGUAGE", 100)
    rows = [(None, f"text {i}" if i % 3 else "a copy", "xx") for i in range(3000)]
    language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert 30 < seen[0] < 150


def test_language_is_told_on_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"xx": ["ka", "to", "mi"], "yy": ["sch", "ung", "er"], "zz": ["é", "eau", "que"]}
    rows = []
    for i in range(600):
        lang = list(syllables)[i % 3]
        rows.append((i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(5, 200))), lang))
    docs = spark.createDataFrame([*rows, (600, None, "xx"), (601, "12 ?", None), (602, "", "yy")], "doc_id long, text string, lang string")
    network = language.train(docs.where("doc_id % 4 <> 2"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(docs, network).collect()}
    assert sum(found[i][0] == lang for i, _, lang in rows if i % 4 == 2) >= 147
    assert [found[i] for i in (600, 601, 602)] == [("und", 0.0)] * 3
    assert all(0 <= score <= 1 for _, score in found.values())


def test_every_labelled_language_is_learned(spark):
    rows = [(i, f"text {i} of a language", f"l{i % 230:03}") for i in range(500)]
    network = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert network.languages == [f"l{i:03}" for i in range(230)]


def test_quality_is_told_on_held_out_texts(spark):
    rng = random.Random(6)
    good = lambda: " ".join(sentence(rng, rng.randrange(20, 90), 5_000)).capitalize() + "."
    bad = lambda: "$$$ ".join(sentence(rng, rng.randrange(20, 90), 30)).upper()
    rows = [(i, (good if i % 4 else bad)()) for i in range(500)] + [(500, None), (501, "")]
    labels = [(i, int(i % 4 > 0)) for i in range(500)] + [(500, None), (501, None)]
    found = quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    tested = [r for r in found if r.held_out and r.doc_id < 500]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found) and len(found) == 502
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)


def test_stored_documents_keep_every_row(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").count()
    for query in (sharding.document_shards, byte_bpe.document_tokens, contamination.contaminated_documents):
        assert query(spark, odd).count() == rows
    empty_ids = hashlib.sha256(b"").hexdigest()
    assert byte_bpe.document_tokens(spark, odd).where(f"n_tokens = 0 AND ids_sha256 <> '{empty_ids}'").count() == 0
