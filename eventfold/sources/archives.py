"""Read vectors from zip archives of text files, one member at a time on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Members that are handed on to Spark at once.
MEMBERS_AT_ONCE = 256


def read_vector_archives(spark: SparkSession, path: str, suffix: str = ".txt", sep: str = ",") -> DataFrame:
    """The numbers in every text file of all zip archives below ``path``: ``name`` (without ``suffix``) and ``vector``.

    Spark deals whole archives to tasks, so a single one has to stay below 2 GB and fit into the memory of a task, but its
    members are unpacked one by one. Members with another ending are passed over. A field that is no number
    becomes a NULL element, and an empty member an empty vector. Folders within an archive are part of the name.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                names, texts = [], []
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    for member in archive.namelist():
                        if member.endswith(suffix):
                            names.append(member.removesuffix(suffix))
                            texts.append(archive.read(member).decode())
                        if len(names) == MEMBERS_AT_ONCE:
                            yield pa.RecordBatch.from_pydict({"name": names, "text": texts})
                            names, texts = [], []
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(texts, pa.string())], ["name", "text"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(path)
    members = files.select("content").mapInArrow(unpack, "name string, text string")
    text = F.btrim("text", F.lit(" \t\r\n"))
    numbers = F.transform(F.split(text, sep), lambda x: F.btrim(x).try_cast("double"))
    return members.select("name", F.when(text == "", F.array().cast("array<double>")).otherwise(numbers).alias("vector"))


def match_to_index(vectors: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Index lines with the vector of the same name; lines and vectors without a partner are left out."""
    return index.join(vectors.withColumn(key, F.col("name").try_cast(index.schema[key].dataType)), key).drop("name")
