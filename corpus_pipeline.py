"""A corpus on its way to training data: five stages over the documents table.

Each stage gets the documents that the one before kept, as stored Parquet, and
returns documents with the same columns; the last one writes token files and
describes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkworks.llm import decontaminate, jaccard_join, queries, toxicity
from sparkworks.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the toxicity chain on the labelled documents and keep what it accepts."""
    models = toxicity.train_toxicity(docs, queries.toxicity_labels(spark, data_dir), queries.TOXICITY_CATEGORIES)
    return toxicity.remove_toxic(docs, models)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 per cent of its five-word shingles."""
    return jaccard_join.remove_near_duplicates(docs, n=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without ten-word passages of the benchmark; shorter items tell nothing."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.remove_contaminated(docs, benchmark, window=10, shortest=10)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents to the target weights of domains, languages and sources."""
    return queries.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return place, number and checksum of each document's ids."""
    return queries.store_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each stored before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    base = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, data_dir)
        kept.write.parquet(f"{base}/{i}")
        docs = spark.read.schema(kept.schema).parquet(f"{base}/{i}")
    return docs
