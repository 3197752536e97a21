"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.alignment import align_tokens, piece_model_path
from coursepulse.llm.chat import format_conversations, read_conversations, text_part
from coursepulse.llm.decontaminate import find_leaks
from coursepulse.llm.frames import bound_batches, table
from coursepulse.llm.line_dedup import drop_shared_lines
from coursepulse.llm.line_quality import judge_documents
from coursepulse.llm.packing import pack_documents
from coursepulse.llm.resampling import resample
from coursepulse.llm.sharding import assign_shards
from coursepulse.llm.simhash import near_duplicates
from coursepulse.llm.token_files import read_token_files, write_token_files
from coursepulse.llm.tokens import prefix_tokens, vocabulary_path
from coursepulse.llm.warc import read_warc, write_warc
from coursepulse.sources.workspace import fresh_folder

MAX_TOKENS = 1024


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document, those dropped because an earlier document has them, and a digest of what stays."""
    return drop_shared_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    bound_batches(spark)
    docs = table(spark, folder, "documents")
    n = F.col("counted.n_tokens")
    return docs.select("doc_id", "text", prefix_tokens("text", vocabulary_path()).alias("counted")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n.alias("n_tokens"),
        (n > MAX_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document over three-word shingles, and the group that links of two bits or fewer make."""
    return near_duplicates(table(spark, folder, "documents"), width=3, max_bits=2)


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in 40 shards of nearly equal bytes."""
    return assign_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 256 to 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_group",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe each document's text, and whether it reads like content."""
    judged = judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "content_share",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names or units."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list what the archives hold for each of them."""
    path = fresh_folder(spark, "warc")
    write_warc(table(spark, folder, "pages"), path)
    return read_warc(spark, path).select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compact files, then list what the files hold for each of them."""
    path = fresh_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, vocabulary_path("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies go together in each document, and a digest of the groups they form."""
    aligned = align_tokens(table(spark, folder, "documents"), vocabulary_path(), piece_model_path())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark, and the quarter of the documents drawn by it."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts (``conv_id, turn, role, text``) and digest what can be read back."""
    back = read_conversations(format_conversations(turns, text_part("text")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
