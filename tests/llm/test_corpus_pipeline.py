"""The document pipeline on rows whose ids are missing or repeat. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"
PASSAGE = "the seven grey herons waited by the old mill until the rain had stopped"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "to", "mi", "ren", "sol"], k=3)) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Labels for the documents 0 to 199, of which every other one is poor, and a benchmark of one passage."""
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, folder: str, stage, rows: list[tuple[int | None, str | None]]) -> list[str | None]:
    docs = spark.createDataFrame([(i, t, "xx", "web") for i, t in rows], SCHEMA).repartition(3)
    return sorted(r.text for r in stage(spark, docs, folder).collect())


def test_a_rejected_row_takes_no_other_row_with_its_id_along(spark, folder):
    good = [prose(1000 + i) for i in range(4)]
    ids = [None, None, 500, 500]
    poor = "$$ 11 ## 22 " * 30
    labelled = [(i, prose(i) if i % 2 else f"$$ {i} ## {i} " * 30) for i in range(200)]
    found = kept(spark, folder, corpus_pipeline.keep_good_quality, [*zip(ids, good), (None, poor), (500, poor), *labelled])
    assert set(good) <= set(found) and poor not in found
    for stage, bad in ((corpus_pipeline.keep_known_languages, "12 !?"), (corpus_pipeline.drop_contaminated, f"{prose(1)} {PASSAGE}")):
        assert kept(spark, folder, stage, [*zip(ids, good), (None, bad), (500, bad)]) == sorted(good)


def test_one_row_of_each_group_of_copies_is_kept_whatever_its_id(spark, folder):
    copied, other, unique = prose(1), prose(2), [prose(i) for i in range(3, 7)]
    rows = [(None, copied), (None, copied), (500, copied), (500, copied), (None, other), (None, other), *zip([None, None, 500, 500], unique)]
    assert kept(spark, folder, corpus_pipeline.drop_near_duplicates, rows) == sorted([copied, other, *unique])
    docs = spark.createDataFrame([(i, copied, "xx", "web") for i in (None, 9, 8)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()] == [8]


def test_each_stage_reads_what_the_one_before_it_wrote(spark, tmp_path, monkeypatch):
    spark.range(10).write.parquet(f"{tmp_path}/documents.parquet")
    read = []

    def drop_first(spark, docs, data_dir):
        read.append({f.rsplit("/", 2)[-2] for f in docs.inputFiles()})
        return docs.where(f"id >= {len(read)}")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("one", drop_first), ("two", drop_first), ("three", drop_first)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 7
    assert read == [{"documents.parquet"}, {"one"}, {"two"}]


def test_texts_in_no_learned_language_go(spark, folder, sf001):
    rng = random.Random(5)
    stored = spark.read.parquet(f"{sf001}/documents.parquet").select(F.lit(1).cast("long").alias("doc_id"), "text", "lang", F.lit("web").alias("source"))
    letters = [(None, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=1500)), None, "none") for _ in range(40)]
    found = corpus_pipeline.keep_known_languages(spark, stored.union(spark.createDataFrame(letters, SCHEMA)), folder)
    kept = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    assert kept["web"] >= 0.98 * stored.count()
    assert kept.get("none", 0) <= 20
