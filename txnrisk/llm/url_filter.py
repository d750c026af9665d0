"""Judge URLs by a list of blocked and allowed hosts and paths, with SQL functions only.

The listed addresses are hashed into a blocked Bloom filter: each sets a few bits in one 64-bit
block. A URL is covered by few possible addresses (its parent domains and folders). Those whose
bits are set go on to an exact join with the list, which drops the filter's false hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Listed addresses for each 64-bit block, on average, and bits that each one sets.
KEYS_PER_BLOCK, BITS_PER_KEY = 4, 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both are empty without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def _folder(path: Column) -> Column:
    """``path`` up to its last slash."""
    return F.regexp_extract(path, r"^[\s\S]*/", 0)


def _block_and_bits(host: Column, folder: Column, blocks: int) -> tuple[Column, Column]:
    bits = F.xxhash64(F.lit("bits"), host, folder)
    places = [F.shiftright(bits, 6 * i).bitwiseAND(63).cast("int") for i in range(BITS_PER_KEY)]
    mask = reduce(Column.bitwiseOR, (F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places))
    return F.pmod(F.xxhash64(host, folder), F.lit(blocks)), mask


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages (``url``, ...).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule covers its host and all subdomains,
    where the page's path starts with the rule's. The longest rule that covers a page decides,
    ``block`` before ``allow`` if one address is listed with both; ``default`` holds where none
    does. A null URL has an empty host and path. Input columns with the added names are replaced.
    """
    listed = rules.select(
        F.col("host").alias("_host"), _folder(F.col("path")).alias("_folder"), F.col("path").alias("_rule_path"), F.col("verdict").alias("_verdict")
    )
    shape = listed.agg(
        F.count("*").alias("n"), F.max(F.size(F.split("_host", r"\."))).alias("labels"), F.max(F.size(F.split("_folder", "/"))).alias("folders")
    ).first()
    blocks = (shape.n or 0) // KEYS_PER_BLOCK + 1
    block, bits = _block_and_bits(F.col("_host"), F.col("_folder"), blocks)
    bloom = listed.select(block.alias("_block"), bits.alias("_bits")).groupBy("_block").agg(F.bit_or("_bits").alias("_set"))

    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    # Equal addresses are judged once. Only as many labels and folders as a rule has can match.
    labels, folders = F.split("host", r"\."), F.split(_folder(F.col("path")), "/")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shape.labels or 1))), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    above = F.transform(F.sequence(F.lit(1), F.least(F.size(folders), F.lit(shape.folders or 1))), lambda n: F.concat(F.array_join(F.slice(folders, 1, n - 1), "/"), F.when(n > 1, "/").otherwise("")))
    addresses = pages.select("host", "path").distinct()
    probes = addresses.select("host", "path", F.explode(parents).alias("_parent"), above.alias("_above")).select("host", "path", "_parent", F.explode("_above").alias("_in"))
    block, bits = _block_and_bits(F.col("_parent"), F.col("_in"), blocks)
    possible = probes.withColumns({"_at": block, "_need": bits}).join(bloom, F.col("_at") == F.col("_block"))
    possible = possible.filter(F.col("_set").bitwiseAND(F.col("_need")) == F.col("_need"))
    exact = (F.col("_parent") == F.col("_host")) & (F.col("_in") == F.col("_folder")) & F.col("path").startswith(F.col("_rule_path"))
    hits = possible.join(listed, exact)
    rank = F.struct(F.length("_host") + F.length("_rule_path"), F.length("_host"), F.col("_verdict") == "block")
    decided = hits.groupBy(F.col("host").alias("_page_host"), F.col("path").alias("_page_path")).agg(
        F.max_by(F.struct(F.concat("_host", "_rule_path").alias("rule"), F.col("_verdict").alias("verdict")), rank).alias("_best")
    )
    judged = pages.join(decided, (F.col("host") == F.col("_page_host")) & (F.col("path") == F.col("_page_path")), "left")
    return judged.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_page_host", "_page_path", "_best")
