"""Each corpus operator applied to a folder of Parquet tables.

Queries are functions ``(spark, root)``. ``root`` holds ``documents`` (doc_id,
text, lang, source), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, quality). Every query reads its whole table and returns a
row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm import (decontamination, html_text, infilling, jaccard_join, mixing, quality_rules, quality_score, secret_scan,
                          sharding, token_alignment, token_counts, vector_search)

SHARDS = 24


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, and where one more shard would take it."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = table(spark, root, "documents").select(
        "doc_id", (F.length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = sharding.place_documents(docs, sharding.shard_tree(SHARDS))
    return sharding.with_slots(placed, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    docs = secret_scan.scan_secrets(table(spark, root, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard_join.similarity_components(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of the sources by target weights takes of every document."""
    return mixing.mix_sources(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    return quality_score.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.with_token_counts(table(spark, root, "documents").select("doc_id", "source", "text"),
                                          drop_text=True)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, drop_text=True)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the result
    and of the text rebuilt from it."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    cut = infilling.fill_in_middle(docs, drop_text=True)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(infilling.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The statistics of every document and whether the quality rules keep it."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(docs, table(spark, root, "labels"))
    return quality_rules.judge_documents(docs, rules, drop_text=True).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """The words of every document that lie in benchmark passages."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    judged = decontamination.find_contamination(docs, table(spark, root, "benchmark"))
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
