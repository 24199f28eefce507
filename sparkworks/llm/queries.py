"""The corpus operators bound to the tables of a data folder: (spark, data_dir) to DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm import (
    decontaminate, jaccard_join, licenses, mixing, nearest, sentence_pieces, substring_dedup, suffix_dedup,
    token_files, toxicity, url_filter, whitening)
from sparkworks.session import scratch_path

#: Label columns in the order in which the chain predicts them; the last one decides.
TOXICITY_CATEGORIES = ("low_quality", "toxic")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document labels as one 0/1 column per category of the chain."""
    return _table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those in ten-word benchmark windows, and a digest of the items found."""
    found = decontaminate.find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: category probabilities of the toxicity chain and whether it is rejected."""
    docs = _table(spark, data_dir, "documents")
    models = toxicity.train_toxicity(docs, toxicity_labels(spark, data_dir), TOXICITY_CATEGORIES)
    return toxicity.score_toxicity(docs, models, TOXICITY_CATEGORIES)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its distinct three-word shingles and its group at 90 per cent similarity."""
    return jaccard_join.near_duplicate_groups(_table(spark, data_dir, "documents"), n=3, percent=90)


#: Hosts and paths with a fixed verdict.
URL_RULES = (url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"),
             url_filter.Rule("block", "example.org", "/en/1"), url_filter.Rule("allow", "com", "/fr/"),
             url_filter.Rule("block", "com", "/de/"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: host, path, the host rule that fits, and whether the URL is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licenses its text names."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier 20-word passages, digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeated 400-byte strings, digest of the rest."""
    kept = suffix_dedup.remove_repeated_strings(_table(spark, data_dir, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Weights in the tree of domain, language and source; nodes not named weigh 1.
MIX_WEIGHTS = {("crawl",): 0.4, ("curated",): 0.6} | {
    (domain, lang): weight for domain in ("crawl", "curated")
    for lang, weight in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}

#: The end-of-document id of the token files.
END_ID = 2


def mix(docs: DataFrame, epoch_col: str | None = None) -> DataFrame:
    """As many words as the corpus has, drawn to ``MIX_WEIGHTS``; the first source is the crawl."""
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    return mixing.mix_sources(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, MIX_WEIGHTS,
                              share=1.0, epoch_col=epoch_col)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn to the target weights, one row per use."""
    return mix(_table(spark, data_dir, "documents"), "epoch").select("doc_id", "lang", "source", "n_chars", "epoch")


def store_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token files to fresh shared storage and describe them as read back."""
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "token-ids")
    token_files.write_token_ids(docs, definition, END_ID, path)
    return token_files.read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: place, number and checksum of its token ids in the files."""
    return store_tokens(_table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, and digest of the text decoded from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoded = sentence_pieces.encode_texts(_table(spark, data_dir, "documents"), file.read())
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the eight leading components: one row per vector and component.

    ``deviation`` is NULL where it doesn't fit 64 bits; ``deviation_exact`` always holds it.
    """
    whitened = whitening.whiten(_table(spark, data_dir, "embeddings"), components=8)
    error = F.lit(whitening.identity_error(whitened, components=8)).cast("double")
    exact = F.col("deviation")
    return whitened.select("vec_id", "n", "explained", exact.try_cast("long").alias("deviation"),
                           exact.alias("deviation_exact"), F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("i")).alias("explained"), error.alias("identity_error"), "deviation_exact")
