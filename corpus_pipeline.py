"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left, and the folder of
tables. ``run`` writes every stage's result to the session's shared folder and reads it back, so a
stage starts from files and not from all the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.jobs import MIXTURE, MIXTURE_LEVELS
from cinerank.llm.mixing import mix_documents
from cinerank.llm.ngram_join import Similarity, keep_one_per_group
from cinerank.llm.packing import pack_documents
from cinerank.llm.quality import keep_good_documents
from cinerank.llm.spans import remove_repeated_spans
from cinerank.llm.work import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return keep_one_per_group(docs, Similarity(part=80, whole=100, words=5))


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without words go."""
    cut = remove_repeated_spans(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mixture of domains and languages; some come more than once."""
    return mix_documents(docs, MIXTURE_LEVELS, MIXTURE).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mixture", mixed_sources),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
