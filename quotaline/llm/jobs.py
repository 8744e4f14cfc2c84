"""One job per operator over the tables under ``root``; each returns one row set."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.llm import (alignment, decontaminate, hilbert, infill, language, licences, packing, simhash, suffixes,
                           toxicity, vantage, warc, wrappers)
from quotaline.llm.staging import staged
from quotaline.session import new_work_dir
from quotaline.sources.tables import load_table


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors to every fiftieth vector, by cosine."""
    vectors = load_table(spark, root, "embeddings")
    return vantage.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(load_table(spark, root, "documents"), shingle=3, max_bits=2)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards along a curve through source, language and length."""
    shards = hilbert.hilbert_shards(load_table(spark, root, "documents"), ["source", "lang", "n_chars"], shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.contaminated(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document also holds."""
    return suffixes.repeated_passages(load_table(spark, root, "documents"), min_words=50)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    return packing.pack(load_table(spark, root, "documents"), tokenizer_path(), length=1024).drop("ids")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_documents(load_table(spark, root, "documents"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licences.scan_licences(load_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
                        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_text(load_table(spark, root, "pages"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to compressed archives and list what they hold."""
    folder = new_work_dir(spark, "archives")
    archives = staged(warc.write_archives(load_table(spark, root, "pages"), folder), "archive-list")
    return warc.read_archives(archives.repartition("path")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how typical its token pairs are."""
    found = alignment.aligned_documents(load_table(spark, root, "documents"), tokenizer_path(),
                                        tokenizer_path("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    found = infill.fill_in_middle(load_table(spark, root, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity.score_documents(load_table(spark, root, "documents"), load_table(spark, root, "labels"))
