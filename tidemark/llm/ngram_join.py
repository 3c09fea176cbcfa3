"""Similarity join of documents by the Jaccard overlap of their word n-grams.

The documents' n-gram sets are the rows of a sparse incidence matrix, and
two documents' overlap is an entry of its product with its own transpose.
Only entries that can reach the threshold are looked at:

* documents with equal sets are one row;
* a row enters the product with the columns of its *prefix* alone.  Sets of
  sizes n and m link only if they share at least ``t / (1 + t) * (n + m)``
  n-grams, so two linked rows meet in the first ``n - ceil(t * n) + 1``
  columns under any order of the columns that all rows share.  The order
  puts n-grams that many documents repeat last, so a passage common to
  thousands of documents does not bring them together;
* where sets of different components meet, all their overlap lies from the
  first shared column on, so a column too late in either set is no candidate;
* shared prefix columns are counted before whole sets are compared.  All further overlap lies in the
  rest of one of the two sets, so a pair with fewer shared columns than
  ``t / (1 + t) * (n + m)`` less that rest is discarded.

Full overlaps are counted for the remaining entries in two blocks: each row
against a few leaders per column, which joins large groups of near copies by
few comparisons, then every remaining entry between rows that are not yet
connected.  No entry between two components is left out, so the components
are those of the complete product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.shared import written
from tidemark.llm.words import Words, map_slices, mix, text_slices

_FOLD = np.uint64(0xD6E8FEB86659FD93)
# Text bytes whose words and n-grams a task holds at a time, which take several times as much memory.
_SHINGLE_SLICE = 1 << 20
# Frequency classes of n-grams are kept in a table of this many bytes, whatever the input's size.
_CLASS_SLOTS = 1 << 22
# Bits in which a task remembers the n-grams it has met.
_SEEN_BITS = 1 << 27
# An n-gram counts as common from this many repeats inside tasks; it decides the order only.
_COMMON = 3
_WANTED_BITS = 1 << 24
_SALTS = 16
# Each mask orders the set hashes differently, and the first set of a column in each order leads it.
_MASKS = [int(x) for x in np.random.default_rng(11).integers(-(1 << 63), (1 << 63) - 1, 80)]
_LEADER_MASKS, _CROWD_MASKS = _MASKS[:16], _MASKS[16:]


def _windows(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    folded = hashes[starts]
    for i in range(1, length):
        folded = (folded ^ (folded >> np.uint64(29))) * _FOLD + hashes[starts + i]
    return mix(folded + np.uint64(length))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text, ascending, and where each text's begin.

    A text with fewer words than ``size`` has its whole sequence as one; a
    text without words has none.
    """
    words = Words(texts)
    counts = words.counts
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(lengths)))
    values = np.empty(begin[-1], np.uint64)
    text = np.repeat(np.arange(len(counts)), lengths)
    starts = words.first[text] + np.arange(begin[-1]) - begin[text]
    for length in range(1, size + 1):
        own = counts[text] == length if length < size else counts[text] >= size
        if own.any():
            values[own] = _windows(words.hashes, starts[own], length)
    for a, b in zip(begin[:-1], begin[1:]):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[fresh], np.concatenate(([0], np.cumsum(fresh)))[begin]


def _summed(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return sums[begin[1:]] - sums[begin[:-1]]


def _set_hash(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    return mix(_summed(mix(values + np.uint64(77)), begin) ^ np.diff(begin).astype(np.uint64)).view(np.int64)


class _Seen:
    """Which n-grams a task has met, within a fixed number of bits; a few new ones pass for met."""

    def __init__(self):
        self.bits = np.zeros(_SEEN_BITS // 8, np.uint8)

    def add(self, values: np.ndarray) -> np.ndarray:
        """Add different n-grams and say which were there before."""
        known = np.ones(len(values), bool)
        for shift in (np.uint64(8), np.uint64(36)):
            place = (values >> shift) % np.uint64(_SEEN_BITS)
            byte, bit = (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)
            known &= self.bits[byte] & bit > 0
            np.bitwise_or.at(self.bits, byte, bit)
        return known


def _survey(documents: DataFrame, size: int) -> DataFrame:
    """Per document its set's size and hash; and, without a document, the n-grams repeated within a task."""

    def run(batches):
        seen = _Seen()
        for batch in (part for whole in batches for part in text_slices(whole, most=_SHINGLE_SLICE)):
            values, begin = shingle_sets(batch.column("text"), size)
            ordered = np.sort(values)
            edge = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, int)
            different = ordered[edge]
            repeats = np.diff(np.append(edge, len(ordered))) - 1 + seen.add(different)
            repeated = repeats > 0
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays([batch.column("doc_id").cast(pa.int64()), pa.nulls(int(repeated.sum()), pa.int64())]),
                    "n": pa.array(np.concatenate((np.diff(begin), repeats[repeated])).astype(np.int64)),
                    "hash": pa.array(np.concatenate((_set_hash(values, begin), different[repeated].view(np.int64)))),
                }
            )

    return documents.mapInArrow(run, "doc_id long, n long, hash long")


def _common_classes(survey: DataFrame) -> np.ndarray:
    """A byte per slot: the binary logarithm of how often its n-grams repeat, 0 for uncommon ones."""
    slots = (
        survey.where("doc_id is null")
        .groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= _COMMON)
        .groupBy(F.expr(f"int(hash & {_CLASS_SLOTS - 1})").alias("slot"))
        .agg(F.floor(F.log2(F.max("n"))).cast("int").alias("level"))
        .toArrow()
    )
    table = np.zeros(_CLASS_SLOTS, np.uint8)
    table[slots.column("slot").to_numpy()] = slots.column("level").to_numpy()
    return table


def _prefixes(documents: DataFrame, size: int, percent: int, common) -> DataFrame:
    """The prefix columns of each distinct set, once per partition."""

    def run(batches):
        table, seen = common.value, set()
        for batch in (part for whole in batches for part in text_slices(whole, most=_SHINGLE_SLICE)):
            values, begin = shingle_sets(batch.column("text"), size)
            owners = _set_hash(values, begin)
            level = table[(values & np.uint64(_CLASS_SLOTS - 1)).astype(np.int64)]
            columns, levels, nodes, sizes, places = [], [], [], [], []
            for i, owner in enumerate(owners.tolist()):
                a, b = begin[i], begin[i + 1]
                if a == b or owner in seen:
                    continue
                seen.add(owner)
                n = b - a
                taken = n - -(-percent * n // 100) + 1
                own, rank = values[a:b], level[a:b]
                order = np.lexsort((own, rank))[:taken] if rank.any() else slice(0, taken)
                columns.append(own[order])
                levels.append(rank[order])
                nodes.append(np.full(taken, owner))
                sizes.append(np.full(taken, n))
                places.append(np.arange(taken))
            if columns:
                yield pa.record_batch(
                    {
                        "gram": pa.array(np.concatenate(columns).view(np.int64)),
                        "level": pa.array(np.concatenate(levels).astype(np.int8)),
                        "node": pa.array(np.concatenate(nodes).astype(np.int64)),
                        "n": pa.array(np.concatenate(sizes).astype(np.int32)),
                        "place": pa.array(np.concatenate(places).astype(np.int32)),
                    }
                )

    return documents.mapInArrow(run, "gram long, level byte, node long, n int, place int")


def _leaders(group=None):
    """The first nodes of a column in each of the fixed orders."""
    smallest = [F.min(F.col("node").bitwiseXOR(F.lit(mask))) for mask in _LEADER_MASKS]
    return F.array_distinct(F.array(*[(x.over(group) if group else x).bitwiseXOR(F.lit(mask)) for x, mask in zip(smallest, _LEADER_MASKS)]))


def _fitting(n: str, place: str, percent: int) -> str:
    """SQL text: enough of both sets is left at a shared column for a link; all their overlap lies from the first one on."""
    return f"least({n} - {place}, other_n - other_place) * {100 + percent}L >= (bigint({n}) + other_n) * {percent}"


def _crowd_pairs(placed: DataFrame, main: DataFrame, aside: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a set outside the crowd at one of its columns and some members that it can still link to there."""
    crowds = placed.join(main.where(f"held > {len(_CROWD_MASKS)}"), "gram").where("component = main")
    first = [F.min(F.struct(F.col("node").bitwiseXOR(F.lit(mask)).alias("node"), "n", "place")) for mask in _CROWD_MASKS]
    crowds = crowds.groupBy("gram").agg(*[x.alias(f"m{i}") for i, x in enumerate(first)])
    members = [F.struct(F.col(f"m{i}.node").bitwiseXOR(F.lit(mask)).alias("node"), f"m{i}.n", f"m{i}.place") for i, mask in enumerate(_CROWD_MASKS)]
    met = aside.join(crowds.select("gram", F.array_distinct(F.array(*members)).alias("members")), "gram")
    fitting = F.expr(f"filter(members, m -> {_fitting('m.n', 'm.place', percent)})")
    return met.select(F.col("other").alias("a"), F.explode(fitting["node"]).alias("b")).distinct()


def _promising(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, n_a, n_b, met) whose sizes and shared prefix columns allow a link."""
    needed = F.ceil(F.lit(percent) * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    rest = F.ceil(F.lit(percent) * F.greatest("n_a", "n_b") / 100) - 1
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return pairs.where(sizes & (F.col("met") >= needed - rest)).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full overlap reaches the threshold."""
    overlap = F.size(F.array_intersect("left_set", "right_set"))
    found = (
        pairs.join(sets.select(F.col("node").alias("b"), F.col("grams").alias("right_set")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("grams").alias("left_set")), "a")
        .where(100 * overlap >= percent * (F.size("left_set") + F.size("right_set") - overlap))
        .select("a", "b")
    )
    return written(found, "links-found")


def _apart(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs (a, b) that are not in one component yet."""
    sides = [joined.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component")) for side in "ab"]
    return pairs.join(sides[0], "a", "left").join(sides[1], "b", "left").where(
        F.coalesce("a_component", "a") != F.coalesce("b_component", "b")).select("a", "b")


def ngram_components(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    Two documents link when their sets of ``size``-word shingles overlap by
    at least ``percent`` of their union; the component is the smallest
    ``doc_id`` reachable by links.  Texts without words (null, empty, blank)
    have no shingles and are their own component.  Rows that repeat a
    ``doc_id`` each count; a null ``doc_id`` is left out.  Only ``doc_id``
    and ``text`` are read, so other columns may have any name.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    survey = written(_survey(documents, size), "shingle-survey")
    found = survey.where("doc_id is not null")
    common = spark.sparkContext.broadcast(_common_classes(survey))
    # The rows of a very common n-gram are spread over salts, each with a leader of its own.
    salted = F.expr("if(level > 8, pmod(xxhash64(node), shiftleft(1L, level - 8)), 0L)")
    group = Window.partitionBy("gram", "salt")
    shared = (
        _prefixes(documents, size, percent, common).withColumn("salt", salted).repartition("gram", "salt")
        .withColumn("low", F.min("node").over(group)).withColumn("high", F.max("node").over(group))
        .where("low != high or level > 8")
        .withColumn("leaders", _leaders(group)).drop("low", "high").distinct()
    )
    shared = written(shared, "shared-shingles")
    first_ids = found.where("n > 0").groupBy(F.col("hash").alias("node"), "n").agg(F.min("doc_id").alias("doc_id"))

    spread = shared.where("level > 8").select("gram", "node", "n")
    spread = spread.join(spread.groupBy("gram").agg(_leaders().alias("leaders")), "gram")
    met = shared.where("level <= 8").select("node", "n", "leaders").union(spread.select("node", "n", "leaders"))
    met = met.select("node", "n", F.explode("leaders").alias("leader")).where("node != leader")
    met = met.groupBy("node", "n", "leader").agg(F.count("*").alias("met")).join(first_ids.select(F.col("node").alias("leader"), F.col("n").alias("n_b")), "leader")
    tried = _promising(met.select(F.col("node").alias("a"), F.col("leader").alias("b"), F.col("n").alias("n_a"), "n_b", "met"), percent)
    tried = written(tried, "leader-pairs")
    sets = _sets_of(documents, tried, first_ids, size)
    # One leader joins most of a group; the others are compared only with what it left apart.
    links = _linked(tried.groupBy("a").agg(F.min("b").alias("b")), sets, percent)
    links = links.union(_linked(_apart(tried, components(links)), sets, percent))

    joined = components(links)
    shared = shared.select("gram", "node", "n", "place")
    placed, main, aside = _divided(shared, joined)
    # Sets that no leader joined to a crowd are tried with more of its members before they meet all of them.
    late = written(_crowd_pairs(placed, main, aside, percent), "crowd-pairs")
    if not late.isEmpty():
        links = links.union(_linked(late, _sets_of(documents, late, first_ids, size), percent))
        joined = components(links)
        placed, main, aside = _divided(shared, joined)
    across = placed.join(aside, "gram").where("component != other_component and (component = main or node < other)")
    across = across.where(_fitting("n", "place", percent))
    rest = across.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    prefixes = placed.groupBy("node", "n").agg(F.collect_list("gram").alias("columns"))
    for side in "ab":
        rest = rest.join(prefixes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("columns").alias(f"columns_{side}")), side)
    rest = _promising(rest.withColumn("met", F.size(F.array_intersect("columns_a", "columns_b"))), percent)
    compared = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = written(rest.join(compared, ["a", "b"], "left_anti"), "remaining-pairs")
    joined = components(links.union(_linked(rest, _sets_of(documents, rest, first_ids, size), percent)))

    return _named_groups(found, joined)


def _spread(rows: DataFrame, table: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """A join with a table of unique keys that gives the rows of a frequent key to several tasks."""
    rows = rows.withColumn("salt", F.pmod(F.hash(by), F.lit(_SALTS)))
    return rows.join(table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))), [key, "salt"], how).drop("salt")


def _named_groups(found: DataFrame, joined: DataFrame) -> DataFrame:
    """Each document with the smallest id among its set's copies and the sets linked to it."""
    sets = found.where("n > 0").groupBy(F.col("hash").alias("node")).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    linked = sets.join(joined, "node", "left").where("component is not null or copies > 1").withColumn("component", F.coalesce("component", "node"))
    linked = written(linked.select("node", "component", "first_id"), "linked-sets")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = _spread(linked.select("node", "component"), smallest, "component", "node").select(F.col("node").alias("hash"), "component_id")
    documents = found.select("doc_id", F.col("n").alias("n_shingles"), "hash")
    grouped = _spread(documents.where("n_shingles > 0"), named, "hash", "doc_id", "left")
    columns = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")]
    return grouped.select(*columns).union(documents.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def _divided(shared: DataFrame, joined: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The prefix columns with their sets' components; where several meet, the largest one, and the rows of the others."""
    placed = written(shared.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed-shingles")
    held = placed.groupBy("gram", "component").agg(F.count("*").alias("held"))
    main = held.groupBy("gram").agg(F.max(F.struct("held", "component")).alias("main"), F.count("*").alias("parts"))
    main = main.where("parts > 1").select("gram", F.col("main.component").alias("main"), "main.held")
    aside = placed.join(main.drop("held"), "gram").where("component != main").select(
        "gram", "main", F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("place").alias("other_place"), F.col("component").alias("other_component"))
    return placed, main, aside


def _sets_of(documents: DataFrame, pairs: DataFrame, first_ids: DataFrame, size: int) -> DataFrame:
    """(node, grams): the whole set of each node in the pairs, and of a few others.

    A bit table of fixed size says which documents to read, so no text is
    shuffled; documents that share a wanted one's bit come along unused.
    """
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = first_ids.join(nodes, "node", "left_semi")
    slots = wanted.select(F.pmod(F.xxhash64("doc_id"), F.lit(_WANTED_BITS)).cast("int").alias("bit"))
    slots = slots.groupBy(F.expr("int(bit div 8)").alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, bit % 8)")).alias("bits")).toArrow()
    table = np.zeros(_WANTED_BITS // 8, np.uint8)
    table[slots.column("byte").to_numpy()] = slots.column("bits").to_numpy()
    wanted_bits = documents.sparkSession.sparkContext.broadcast(table)

    def run(batch):
        bits = batch.column("bit").to_numpy()
        kept = batch.filter(pa.array((wanted_bits.value[bits >> 3] >> (bits & 7)) & 1 > 0))
        values, begin = shingle_sets(kept.column("text"), size)
        grams = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values.view(np.int64)))
        return pa.record_batch({"node": pa.array(_set_hash(values, begin)), "grams": grams})

    rows = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(_WANTED_BITS)).cast("int").alias("bit"), "text")
    return written(map_slices(rows, run, "node long, grams array<long>", most=_SHINGLE_SLICE), "shingle-sets")
