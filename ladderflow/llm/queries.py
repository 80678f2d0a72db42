"""Jobs over the text tables: each takes (spark, tables_dir) and covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.llm import (
    bpe,
    centroids,
    decontamination,
    html_text,
    importance,
    jaccard_join,
    line_dedup,
    passages,
    personal_data,
    quality,
    secret_scan,
    substring_dedup,
    url_filter,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode it again."""
    return bpe.token_digests(_table(spark, tables_dir, "documents"), bpe.read_ranks())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by its words, its repetitions and its share of site boilerplate."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate personal data in every document."""
    return personal_data.personal_data_spans(_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate credentials in every document."""
    return secret_scan.secret_spans(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url and its aliases."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark passages in every document."""
    return decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_text.main_text(_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find passages of 50 words and more that repeat across documents."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def unique_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove word sequences that stand elsewhere too, and digest what is left."""
    return substring_dedup.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents by shingle similarity."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by its likeness to the benchmark, and draw a twentieth of them."""
    drawn = importance.importance(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embedding vectors around eight centroids."""
    found = centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    components = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return found.withColumn("centroid_sha256", F.sha2(components, 256)).drop("centroid")


def unique_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document has already, and digest what is left."""
    found = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
