"""Ready-made queries over a folder of corpus tables.

Each takes (spark, folder), where the folder holds the parquet tables
``documents``, ``embeddings`` and ``benchmark``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.llm.bpe import encode, read_ranks
from textflow.llm.clusters import cluster_vectors
from textflow.llm.decontamination import find_contamination
from textflow.llm.exact_dedup import exact_duplicates
from textflow.llm.language import learn_languages, predict_language
from textflow.llm.licences import scan_licences
from textflow.llm.lines import drop_repeated_lines
from textflow.llm.mixing import mix_sources
from textflow.llm.near_dedup import near_duplicates
from textflow.llm.neighbours import nearest_neighbours
from textflow.llm.passages import remove_repeated_passages
from textflow.llm.runs import collapse_runs
from textflow.llm.sharding import add_shard, assign_shards, even_tree, shard_of

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in a tokenizer folder, by default
    the one that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def word_count(text_col: str) -> Column:
    """The number of words in a text, parted by ASCII white space."""
    return F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text as tokens and back: token counts, and digests of the ids and
    of the decoded bytes, which show that nothing was lost."""
    tokens = encode(documents(spark, folder).select("doc_id", "text"), vocabulary(), decoded=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that never saw the texts
    of the held-out third."""
    docs = documents(spark, folder).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    )
    net = learn_languages(docs.where("NOT held_out"))
    return predict_language(docs.select("doc_id", "held_out", "text"), net).drop("text")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return exact_duplicates(documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85% or more."""
    return near_duplicates(documents(spark, folder))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24, its place there, and the shard it would
    have if one more were added."""
    tree = even_tree(2, 3, 4)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    rows = documents(spark, folder).select(
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(rows, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), add_shard(tree)).alias("grown_shard"),
    )


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, so that the
    sources reach their targets."""
    mixed = mix_sources(documents(spark, folder), word_count("text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def scan_document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices in every document."""
    found = scan_licences(documents(spark, folder).select("doc_id", "text"))
    spoken = F.array_distinct("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(spoken), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(spoken, F.col("notices.label"))), ",").alias("labels"),
        "score",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def drop_repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are near copies of an earlier one."""
    return drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))


def remove_repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere. In
    the text, a character that a cut has parted becomes U+FFFD."""
    found = remove_repeated_passages(documents(spark, folder))
    return found.withColumn("text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))).drop("kept_bytes")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, after ten rounds of k-means."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return cluster_vectors(vectors).withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")


def find_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold ten words in a row of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_contamination(documents(spark, folder), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: how many, the one with the most
    rounds, and digests of all runs and of the text without their repeats."""
    def by_rounds(a: Column, b: Column) -> Column:
        # Runs come by start, then period, which decides between equal ones.
        left, right = a.length * b.period, b.length * a.period
        earlier = (a.start < b.start) | ((a.start == b.start) & (a.period < b.period))
        return F.when(left > right, -1).when(left < right, 1).when(earlier, -1).otherwise(1)

    best = F.get(F.array_sort("runs", by_rounds), F.lit(0))
    line = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    lines = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (
        collapse_runs(docs)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
            F.sha2(lines, 256).alias("runs_sha256"),
            F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        )
    )
