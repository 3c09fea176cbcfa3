"""Allow or block web addresses by a list of hosts and path beginnings, however long the list.

An entry (host, path) covers its host and all subdomains, as far as the
address's path begins with the entry's.  The longest entry decides.

Every address has a few *keys*: a parent domain with a beginning of its path,
each of a length that some entry has.  The keys are looked up twice:

1. in a blocked Bloom filter of the listed entries.  An entry sets one bit in
   each of the four words of one block, so a lookup reads a single row of a
   table of at most ``blocks`` rows, which is small enough to broadcast
   whatever the list's length.  Addresses whose keys all miss need no more;
2. by an exact hash join of the possible hits with the list, which removes the
   false positives.  A longer list lets more of them through the filter, but
   none through the join.  Keys are salted, so a domain with a third of all
   addresses is joined by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At 40 bytes a block the filter stays near 10 MB; four million entries leave one false positive in about a hundred keys.
BLOCKS = 1 << 18
_SALTS = 16
_WORDS = ["word0", "word1", "word2", "word3"]
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def canonical_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in small letters A to Z; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def canonical_path(url: Column) -> Column:
    """The path without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("key_host", "key_path"), F.lit(blocks)).alias("block")


def _bit(word: int) -> Column:
    """The key's bit in one word of its block."""
    return F.expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64(key_path, key_host), {6 * word}) & 63))")


def bloom_blocks(entries: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """The filter's blocks that hold any of the entries (key_host, key_path)."""
    bits = entries.select(_block(blocks), *[_bit(i).alias(word) for i, word in enumerate(_WORDS)])
    return bits.groupBy("block").agg(*[F.bit_or(word).alias(word) for word in _WORDS])


def _lengths(entries: DataFrame, column: str) -> Column:
    """The different lengths of a column's values, as an array literal."""
    found = entries.select(F.length(column).alias("n")).distinct().collect()
    return F.array(*[F.lit(n) for n in sorted(row.n for row in found)]).cast("array<int>")


def address_keys(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """The addresses (with host and path), once for each key that an entry's lengths allow."""
    host, path = F.col("host"), F.col("path")
    starts = F.filter(_lengths(entries, "key_host"), lambda n: (n == F.length(host)) | (F.substr(host, F.length(host) - n, F.lit(1)) == ".") & (n < F.length(host)))
    domains = F.transform(starts, lambda n: F.right(host, n))
    beginnings = F.transform(F.filter(_lengths(entries, "key_path"), lambda n: n <= F.length(path)), lambda n: F.left(path, n))
    return addresses.withColumn("key_host", F.explode(domains)).withColumn("key_path", F.explode(beginnings))


def possible_hits(keys: DataFrame, entries: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """The keys whose bits are all set: every listed one and a few others."""
    found = keys.withColumn("block", _block(blocks)).join(F.broadcast(bloom_blocks(entries, blocks)), "block")
    for i, word in enumerate(_WORDS):
        found = found.where(F.col(word).bitwiseAND(_bit(i)) != 0)
    return found.drop("block", *_WORDS)


def judge_urls(pages: DataFrame, listed: DataFrame, unlisted: str = "allow", blocks: int = BLOCKS) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``listed`` has the columns host, path and verdict (``allow`` or
    ``block``).  ``rule`` is the deciding entry's host and path in one, null
    for addresses that no entry covers, whose verdict is ``unlisted``.  Of
    entries that are equally long the one with the longer host decides, and an
    entry listed with both verdicts blocks.  Entries without a host or verdict are ignored; a
    null path covers the whole host.  Addresses that are null or have no
    ``://`` have an empty host and path.  Repeated rows and null ids each keep
    their row; other columns of either table are not read.
    """
    entries = listed.select(
        F.translate("host", _CAPITALS, _SMALL).alias("key_host"), F.coalesce("path", F.lit("")).alias("key_path"), "verdict")
    entries = entries.where("key_host != ''").groupBy("key_host", "key_path").agg(F.max("verdict").alias("verdict")).where("verdict is not null")
    addresses = pages.select("page_id", canonical_host(F.col("url")).alias("host"), canonical_path(F.col("url")).alias("path"))

    hits = possible_hits(address_keys(addresses.where("host != ''"), entries), entries, blocks)
    hits = hits.withColumn("salt", F.pmod(F.hash("page_id", "path"), F.lit(_SALTS)))
    salted = entries.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    rule = F.concat("key_host", "key_path")
    decided = hits.join(salted, ["key_host", "key_path", "salt"]).select(
        "page_id", "host", "path", F.lit(0).alias("rows"),
        F.struct(F.length(rule).alias("length"), F.length("key_host").alias("host_length"), rule.alias("rule"), "verdict").alias("best"))

    every = addresses.select("page_id", "host", "path", F.lit(1).alias("rows"), F.lit(None).cast(decided.schema["best"].dataType).alias("best"))
    judged = every.union(decided).groupBy("page_id", "host", "path").agg(F.sum("rows").alias("rows"), F.max("best").alias("best"))
    judged = judged.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return judged.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))
