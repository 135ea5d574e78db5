"""Prepare the documents of a corpus for training: clean, deduplicate, decontaminate, mix, shard.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables_dir) and
returns the documents it keeps, with all their columns; the last one also says in
which shard and slot each of them is stored. ``run`` writes every stage's result as
Parquet and hands it to the next one, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import contamination, jaccard, mixing, quality, resharding
from farebox.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark text."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    return mixing.mix_sources(docs)


def write_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Store the documents in shards of equal bytes and say where each one lies."""
    return resharding.read_shards(docs, resharding.reshard(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
