"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. All but the last return
the same columns as the documents table:

1. ``language``: unlabelled documents get their language; those without any go.
2. ``near_duplicates``: one document of each group of near copies stays.
3. ``repeated_passages``: a passage that several documents hold stays in the first.
4. ``decontamination``: documents that hold benchmark items go.
5. ``packing``: what is left becomes sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.llm import decontaminate, language, packing, simhash, suffixes
from quotaline.llm.jobs import tokenizer_path
from quotaline.llm.staging import staged
from quotaline.sources.tables import load_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Name the language of unlabelled documents and drop those in which none is found.

    None is found in null texts and texts without letters. Labels stay as they are. Without any
    labelled text there is no language to learn: all texts with letters stay, unlabelled.
    """
    prototypes = language.learn(docs.where(F.col("lang") != language.UNKNOWN))
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.identify(F.col("text"), prototypes)["lang"])
    known = F.coalesce(F.nullif("lang", F.lit(language.UNKNOWN)), "_found")
    return found.where(F.col("_found") != language.UNKNOWN).withColumn("lang", known).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its row is repeated.

    Rows that share an id but not the text's fingerprint are different documents and stay.
    """
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").withColumn("_code", simhash.fingerprint(F.col("text"), 3))
    return kept.dropDuplicates(["doc_id", "_code"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that a document of smaller id holds; emptied documents go."""
    cut = suffixes.drop_repeated_passages(docs, min_words=50)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).where(F.trim("text") != "")


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold items of the benchmark table under ``root``."""
    leaks = decontaminate.contaminated(docs, load_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens, one row per piece with its token ids."""
    return packing.pack(docs, tokenizer_path(), length=1024)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``; each writes its result for the next."""
    docs = load_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
