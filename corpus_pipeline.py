"""The training-corpus pipeline: from raw documents to a tokenized mix.

Each stage takes (spark, docs, folder) and returns the documents for the next
one, with the same columns; the last returns tokens. Columns other than doc_id,
text, lang and source may have any names and stay with their document. An empty
table stays empty, and texts may be of any length. ``run`` writes each stage's
result to the shared scratch folder, so that a lost executor never costs more
than the present stage, and removes it once the next result is there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.llm.arrays import quoted
from textflow.llm.bpe import encode
from textflow.llm.exact_dedup import digests, exact_duplicates
from textflow.llm.language import learn_languages, predict_language
from textflow.llm.mixing import mix_sources
from textflow.llm.near_dedup import near_duplicates
from textflow.llm.queries import documents, vocabulary, word_count
from textflow.session import scratch_path
from textflow.sources.sinks import discard

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source")


def keeps_columns(stage: Stage) -> Stage:
    """Lets a stage see COLUMNS, and all other columns as one struct, ``others``,
    so that no helper column of a stage can meet one of the same name."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        packed = docs.select(*COLUMNS, F.struct(F.lit(True), *[F.col(quoted(c)) for c in others]).alias("others"))
        kept = stage(spark, packed, folder)
        return kept.select(*[F.col(c) if c in COLUMNS else F.col("others")[c].alias(c) for c in docs.columns])

    return run_stage


@keeps_columns
def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter (or without a text) and fills in missing
    labels. The labelled documents teach the rest; if there are none, every
    document with a letter stays, without a label."""
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    net = learn_languages(docs)
    if net is None:
        return lettered
    found = predict_language(lettered, net)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@keeps_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group with equal texts, also where ids are
    repeated or null."""
    row = F.struct("doc_id", "text_sha256").alias("_row")
    kept = exact_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(row)
    rows = digests(docs).select(*docs.columns, row).dropDuplicates(["_row"])
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: texts whose five-word
    shingles overlap by 80% or more. Ids may be repeated or null."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    kept = near_duplicates(rows, "_row", percent=80).where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row", "doc_id", "text"]).select(docs.columns)


@keeps_columns
def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops and repeats documents so that the sources have their target sizes.
    Ids may be repeated or null."""
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    # Equal rows become one, which gets the copies of all of them.
    copies = mix_sources(rows, word_count("text"), "_row").groupBy("_row").agg(F.sum("copies").cast("int").alias("_copies"))
    once = rows.join(copies.where("_copies > 0"), "_row").dropDuplicates(["_row", "doc_id", "text"])
    return once.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document, and where each starts in the text."""
    return encode(docs.select("doc_id", "lang", "source", "text"), vocabulary()).drop("text")


STAGES = [
    ("language", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; returns the tokens."""
    docs, before = documents(spark, folder), None
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            discard(spark, before)
        before = path
    return docs
