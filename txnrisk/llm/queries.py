"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import byte_bpe, divergence, metric_tree, mixing, ngram_trie, quality, repeats, resharding, secret_scan, simhash, token_counts, url_filter
from txnrisk.llm.running import random_key
from txnrisk.llm.words import word_count
from txnrisk.sources.tables import materialize, new_table_path, read_table, table_path

#: Listed addresses: host, path and verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

SHARDS = 24


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 1, 2, 3 takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mixture(materialize(docs, "document_sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that lie in one shard per group of sources, moved to 24 shards of equal bytes.

    Changed shards are written; size and checksum are those of the texts as they then lie.
    """
    text = F.coalesce("text", F.lit(""))
    measures = {"size": (F.octet_length(text) + 8).cast("long"), "text_crc32": F.crc32(text)}
    old_shard = F.coalesce(F.pmod(F.xxhash64("source"), F.lit(SHARDS)).cast("int"), F.lit(0))
    docs = read_table(spark, data_dir, "documents").withColumns({"size": measures["size"], "old_shard": old_shard, "order_key": random_key(F.col("doc_id"), measures["text_crc32"])})
    moved = resharding.reshard(docs, SHARDS)
    old_dir, new_dir = table_path(data_dir, "documents"), new_table_path(spark, "shards")
    places = resharding.rewrite_shards(moved, old_dir, new_dir).collect()
    unchanged = moved.filter(F.col("old_shard").isin([p["shard"] for p in places if not p["path"].startswith(new_dir)]))
    lying = spark.read.schema(moved.schema).parquet(new_dir).unionByName(unchanged).withColumns(measures)
    return lying.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the listed hosts and paths."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def judged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts that decide it."""
    return quality.judge_quality(read_table(spark, data_dir, "documents")).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base = [rule.kind for rule in secret_scan.RULES[:3]]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.filter("secrets", lambda s: s["number"] < len(base))
    return found.select("doc_id", *map(count, base), F.sha2(joined(listed), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def tokenizer_ranks() -> bytes:
    """The rank file for many languages in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def token_digests(encoded: DataFrame, ranks: bytes, *more: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded bytes of encoded documents, and columns named in ``more``."""
    decoded = byte_bpe.decode(encoded, ranks)
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"), *more)


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    ranks = tokenizer_ranks()
    return token_digests(byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its passages of 35 words or more that occur more than once."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth one, with components in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(F.lit(64.0) * x)).cast("double"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", steps.alias("vector"))
    return metric_tree.largest_products(vectors, F.col("vec_id") % 20 == 0)


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is by a language model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return ngram_trie.score_texts(read_table(spark, data_dir, "documents"), held_out)


#: Tokens that fit a model's context.
TOKEN_LIMIT = 512


def counted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of each document, and whether they are too many for a model's context."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the words of each source differ from the others in its language, and its typical words."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
