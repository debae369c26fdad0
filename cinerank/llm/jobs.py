"""The corpus operators applied to whole tables with production parameters.

Each function takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (
    language,
    licenses,
    mixing,
    nearest,
    negatives,
    ngram_join,
    packing,
    quality,
    scoring,
    spans,
    toxicity,
    urls,
    whitening,
)

URL_RULES = [
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
]
# Domains, told apart by how their texts are written, and languages have target weights. Within
# each, sources are weighted by a power of their measured size, so a large crawl doesn't drown the
# others and sources of equal size are used alike.
MIXTURE_LEVELS = {"domain": mixing.DOMAIN, "lang": "lang", "source": "source"}
MIXTURE = mixing.Mixture(
    {
        "domain": {"prose": 0.7, "code": 0.15, "dialogue": 0.1, "list": 0.05},
        "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    },
    others={"lang": 0.02},
    size_powers={"source": 0.7},
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by at least 85%."""
    return ngram_join.similarity_components(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of every document."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of each epoch of a mixture with target weights per domain and language, evened out by source."""
    mixed = mixing.mix_documents(_table(spark, tables_dir, "documents"), MIXTURE_LEVELS, MIXTURE)
    return mixed.select("doc_id", "lang", "source", "mix_epoch", "mix_place")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    apart = language.held_out(F.col("doc_id"), 4, 2)
    model = language.learn_languages(documents.where(~apart))
    judged = language.identify_languages(documents.select("doc_id", apart.alias("held_out"), "text"), model)
    return judged.select("doc_id", "held_out", "lang_pred", "score", "lang_shares")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", nearest.floored(F.col("embedding")).alias("vector")
    )
    return nearest.largest_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def deduplicated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages that an earlier one holds."""
    return spans.remove_repeated_spans(_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    documents = _table(spark, tables_dir, "documents")
    return scoring.score_documents(documents, language.held_out(F.col("doc_id"), 5, 1))


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a known licence notice or text."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"), licenses.known_digests(spark))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the first four principal components, scaled to a variance of one."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", nearest.floored(F.col("embedding"), 256).alias("vector")
    )
    # A deviation beyond 64 bits is null.
    return whitening.whitened_rows(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with every seventh label moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", moved.alias("label"), nearest.floored(F.col("embedding"), 256).alias("vector")
    )
    return negatives.mine_negatives(vectors, F.col("vec_id") % 50 == 0)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of every document, learned from two thirds of the labels."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(documents, labels.where(~language.held_out(F.col("doc_id"), 3, 1)))
    apart = language.held_out(F.col("doc_id"), 3, 1).alias("held_out")
    scored = toxicity.score_toxicity(documents.select("doc_id", apart, "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))
