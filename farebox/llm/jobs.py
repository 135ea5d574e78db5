"""The corpus operators applied to whole tables of a folder.

Each job takes ``(spark, tables_dir)``, reads the tables it needs as
``{name}.parquet`` (``documents``, ``labels``, ``benchmark``, ``pages``) and
returns one row per document or page, with figures that can be checked against
the text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    contamination,
    jaccard,
    mixing,
    perplexity,
    personal_data,
    quality,
    rendering,
    resharding,
    token_counts,
    token_files,
    vector_codes,
)

# Texts scored below this are predicted to be of low quality.
QUALITY_CUT = 0.3
# Longest sequence, in tokens, that a training example may fill.
MAX_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return jaccard.link_similar(_table(spark, tables_dir, "documents"))


def reshard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, read back from the written shards."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    placed = resharding.read_shards(docs, resharding.reshard(docs, shards=24))
    return placed.select(
        "doc_id", resharding.record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it could have been trained on."""
    scored = quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes of every document."""
    plan = mixing.plan_mix(_table(spark, tables_dir, "documents"))
    return (plan.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select(F.col("id").alias("doc_id"), F.col("size").cast("long").alias("size"), "source_size", "target",
                    (F.col("size").cast("long") * F.col("copies")).alias("taken"), "source", "copies"))


def judge_document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and perplexity verdict of every document."""
    return perplexity.apply_rules(_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region of a document that holds a benchmark text, small edits included."""
    return contamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def render_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return rendering.render_pages(_table(spark, tables_dir, "pages"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the written files."""
    docs = _table(spark, tables_dir, "documents")
    return token_files.read_token_files(docs, token_files.write_token_files(docs, token_files.default_tokenizer()))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of openly written identifiers per document, and all spans, disguised ones included."""
    found = personal_data.find_identifiers(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and how many of its characters fit the longest allowed sequence."""
    counted = token_counts.count_prefixes(_table(spark, tables_dir, "documents"), token_counts.default_tokenizer())
    tokens = F.col("prefix_tokens")
    n_tokens = token_counts.tokens_of(tokens).cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > MAX_TOKENS).alias("over_limit"),
                          token_counts.fitting_chars(tokens, MAX_TOKENS).alias("fitting_chars"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings with their errors, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))
    numbers = "" if books is None else ",".join(str(int(x)) for x in books.ravel())
    return codes.withColumn("codebooks_sha256", F.lit(hashlib.sha256(numbers.encode()).hexdigest()))
