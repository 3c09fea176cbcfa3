"""SimHash fingerprints and the search for fingerprints that differ in few bits.

Every pair of neighbouring words votes on each of 128 bits with the hash of
the pair, as often as the pair occurs; a bit is set when more than half of
the votes set it.  Texts that share a share ``s`` of their pairs differ in
about ``acos(s) / pi`` of the bits.  All of it is DataFrame expressions: the
votes are plain sums that combine before the shuffle, two bits to a sum.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import written

BITS = 128
_LOW = (1 << 32) - 1


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The key columns and ``fingerprint``, 32 hexadecimal digits, per distinct key.

    Texts without words (null, empty, blank) have only zeros.  The texts of
    rows that share a key vote together.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    pairs = texts.select(*keys, words.alias("words")).select(
        *keys, F.explode_outer(F.expr("arrays_zip(words, slice(words, 2, greatest(size(words) - 1, 0)))")).alias("pair")
    )
    hashed = pairs.select(*keys, F.when(F.col("pair").isNotNull(), F.xxhash64("pair.words", "pair.`1`")).alias("first"))
    hashed = hashed.withColumn("second", F.when(F.col("first").isNotNull(), F.xxhash64("first")))
    lanes = [F.expr(f"sum(shiftright({h}, {bit}) & 4294967297)").alias(f"{h}_{bit}") for h in ("first", "second") for bit in range(32)]
    votes = hashed.groupBy(*keys).agg(F.count("first").alias("votes"), *lanes)

    def digits(half: str, shift: int) -> str:
        sums = ", ".join(f"coalesce({half}_{bit}, 0L)" for bit in range(32))
        set_bits = f"aggregate(array({sums}), 0L, (bits, v) -> shiftleft(bits, 1) + if(2 * (shiftright(v, {shift}) & {_LOW}) > votes, 1L, 0L))"
        return f"lpad(lower(hex({set_bits})), 8, '0')"

    return votes.select(*keys, F.expr(f"concat({', '.join(digits(h, s) for h in ('first', 'second') for s in (0, 32))})").alias("fingerprint"))


def bits_apart(a: str, b: str):
    """In how many bits two fingerprints differ."""
    part = "bigint(conv(substr({}, {}, 8), 16, 10))"
    return F.expr(" + ".join(f"bit_count({part.format(a, i)} ^ {part.format(b, i)})" for i in (1, 9, 17, 25)))


def likeness(a: str, b: str):
    """Estimated similarity of two texts from their fingerprints: 1 for equal ones, 0 for unrelated ones."""
    return F.greatest(F.lit(0.0), F.cos(bits_apart(a, b) * (F.lit(3.141592653589793) / BITS)))


def near_fingerprints(prints: DataFrame, radius: int = 6, blocks: int = 8) -> DataFrame:
    """(a, b, bits): every pair of different fingerprints at most ``radius`` bits apart.

    The bits are cut into ``blocks``; fingerprints within the radius agree on
    at least ``blocks - radius`` of them.  There is one table per choice of
    that many blocks, keyed by their bits, so no pair in reach is missed.
    Rows that share a fingerprint count once; join back on ``fingerprint``.
    """
    if not 0 <= radius < blocks or 32 % blocks:
        raise ValueError("radius must be below blocks, and blocks must divide the 32 digits")
    width = 32 // blocks
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    tables = F.array(*[F.concat(F.lit(f"{n}:"), *[F.substring("fingerprint", 1 + width * block, width) for block in chosen]) for n, chosen in enumerate(combinations(range(blocks), blocks - radius))])
    keyed = distinct.select("fingerprint", F.explode(tables).alias("key"))
    pairs = keyed.select("key", F.col("fingerprint").alias("a")).join(keyed.select("key", F.col("fingerprint").alias("b")), "key").where("a < b")
    return pairs.select("a", "b", bits_apart("a", "b").cast("int").alias("bits")).where(F.col("bits") <= radius).distinct()


def with_next_text(documents: DataFrame, block: int = 1024) -> DataFrame:
    """Each row of (doc_id, text) with the row that follows it in ascending order; the first follows the last.

    Adds ``place``, which tells rows with the same ``doc_id`` apart, and
    ``next_id``, ``next_place``, ``next_text`` and the ``block``.  Rows are ordered inside
    blocks of neighbouring ids, and only one id per block is ordered beyond.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    rows = rows.withColumn("block", F.floor(F.col("doc_id") / block))
    firsts = rows.groupBy("block").agg(F.min("doc_id").alias("first_id")).withColumn("span", F.floor(F.col("block") / block))
    spans = firsts.groupBy("span").agg(F.min("first_id").alias("span_first"))
    everything = Window.orderBy("span")
    spans = spans.select("span", F.coalesce(F.lead("span_first").over(everything), F.first("span_first").over(everything)).alias("after_span"))
    following = firsts.join(spans, "span").select(
        "block", F.coalesce(F.lead("first_id").over(Window.partitionBy("span").orderBy("block")), "after_span").alias("after_id"))
    heads = rows.join(following.select(F.col("after_id").alias("doc_id")), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("after_text"))
    following = following.join(heads.withColumnRenamed("doc_id", "after_id"), "after_id")
    order = Window.partitionBy("block").orderBy("doc_id", "text")
    placed = rows.select("*", F.row_number().over(order).alias("place"), F.lead("doc_id").over(order).alias("lead_id"), F.lead("text").over(order).alias("lead_text"))
    return placed.join(following, "block", "left").select(
        "block", "doc_id", "place", "text", F.coalesce("lead_id", "after_id").alias("next_id"),
        F.when(F.col("lead_id").isNull(), 1).otherwise(F.col("place") + 1).alias("next_place"), F.coalesce("lead_text", "after_text").alias("next_text"))


def edit_sensitivity(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, its half-replaced form and the next text, and compare them.

    The second half of a text gives way to the start of the next document's.
    ``near_edited`` and ``near_next`` show how the fingerprint tells a half
    copy from an unrelated text.  Null texts count as empty; a null
    ``doc_id`` is left out; rows that share one are ordered by text.
    """
    half = "length(text) div 2"
    both = with_next_text(documents).select(
        "block", "doc_id", "place", "next_id", "next_place", F.length("text").cast("long").alias("n_chars"), "text",
        F.expr(f"concat(substring(text, 1, length(text) - int({half})), substring(next_text, 1, int({half})))").alias("edited"))
    both = both.withColumn("edited_sha256", F.sha2("edited", 256))
    # The rows are already dealt out by block, so with it among the keys the votes need no further shuffle.
    keys = ["block", "doc_id", "place", "next_id", "next_place", "n_chars", "edited_sha256", "is_edited"]
    versions = both.select(*keys[:-1], F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("version"))
    prints = written(simhash(versions.select(*keys[:-1], "version.*"), keys), "fingerprints")
    plain, edited = prints.where("not is_edited"), prints.where("is_edited")
    return (
        plain.join(edited.select("doc_id", "place", F.col("fingerprint").alias("edited_fingerprint")), ["doc_id", "place"])
        .join(plain.select(F.col("doc_id").alias("next_id"), F.col("place").alias("next_place"), F.col("fingerprint").alias("next_fingerprint")), ["next_id", "next_place"])
        .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"))
    )
