"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, from Parquet, and
returns the documents it keeps with the same columns; the last returns the
pieces of the packed sequences. Stages treat odd rows as their operators do:
null and empty texts fail the quality rules, and an empty table stays empty.

Run it with ``spark-submit corpus_pipeline.py <folder of tables>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.decontaminate import drop_leaking
from coursepulse.llm.frames import table
from coursepulse.llm.line_dedup import drop_shared_lines
from coursepulse.llm.line_quality import keep_good
from coursepulse.llm.packing import pack_documents
from coursepulse.llm.simhash import keep_firsts
from coursepulse.llm.tokens import vocabulary_path
from coursepulse.sources.workspace import fresh_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like content."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier one has."""
    cut = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_firsts(docs, width=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking(docs, table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, placed in sequences of 256 to 1,024 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("window").agg(
        F.count_distinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).show()
