"""Turn raw documents into clean, encoded training text.

Each stage is a function of (spark, docs, data_dir) that works on all that the stage before it kept. All but the
last return the columns of ``documents`` and ``_row_key``, a number of its own for every row. Each row stays or goes
by its own text, so ids may repeat or be missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.byte_bpe import decode_tokens, encode_texts, load_bpe
from eventfold.llm.contamination import find_passages
from eventfold.llm.language import UNDETERMINED, identify_language, train
from eventfold.llm.near_duplicates import near_duplicates
from eventfold.llm.quality import fit_quality, held_out, measure_texts, score_quality
from eventfold.session import cut_lineage, output_path

ROW_KEY = "_row_key"

#: A document goes if no language is at least this likely. Of 51,282 documents in learned languages 468 score below 0.8 and
#: 818 below 0.9, many of them with passages in another language; of 1,500 texts of random letters, 1,351 and 1,452.
LEAST_LANGUAGE_SCORE = 0.85


def _numbered(docs: DataFrame) -> DataFrame:
    """With a key for every row. It is made once and stored, since Spark may number rows anew each time it reads them."""
    return docs if ROW_KEY in docs.columns else cut_lineage(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose key isn't among the rejected ones."""
    return docs.join(rejected.select(ROW_KEY), ROW_KEY, "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the stored labels, finds poor."""
    docs = _numbered(docs)
    measured = measure_texts(docs.select(F.struct("doc_id", ROW_KEY).alias("id"), "text"), "id")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    model = fit_quality(measured.select("id.doc_id", "measures").withColumnRenamed("doc_id", "id"), labels)
    return _without(docs, score_quality(measured, model).where("score < 0.5").select(f"id.{ROW_KEY}"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that resemble no language."""
    docs = _numbered(docs)
    found = identify_language(docs, train(docs, ROW_KEY), ROW_KEY)
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id; a missing id comes last."""
    docs = _numbered(docs)
    ordered = docs.select(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW_KEY).alias("id"), "text")
    return _without(docs, near_duplicates(ordered, "id").where("NOT kept").select(f"id.{ROW_KEY}"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    docs = _numbered(docs)
    return _without(docs, find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), ROW_KEY).where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts, decode them again and say whether every byte came back: ``tokens``, ``n_tokens``, ``intact``."""
    bpe = load_bpe()
    decoded = decode_tokens(encode_texts(docs, bpe), bpe)
    return decoded.select("doc_id", "lang", "source", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens",
                          (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("intact"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents.

    What a stage keeps is written to a folder of this run below the session's output folder and read back for the
    next one, so that no stage works out the earlier ones again. The tables stay there.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = output_path(spark, f"corpus_pipeline/{uuid.uuid4().hex}")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
