"""Token ids of whole documents in binary shards with constant-time keyed access.

A shard is a row of a Parquet table: the concatenated ids of consecutive
documents as little-endian unsigned integers, and an index over its keys.
The index is a minimal perfect hash: a first hash picks a displacement, which
sends the key to a slot of its own.  A slot stores a fingerprint of its key,
so that a key the shard lacks is recognised, and the position of the document.
Shards follow ascending document ids and record the range they cover.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import Words, mix, text_slices

SHARD_TOKENS = 2_000_000
_CACHED_WORDS = 1_000_000
_LATIN = "".join(chr(c) for c in range(256) if chr(c).isalpha() and chr(c) not in "ªº")
_SCHEMA = "first_id long, last_id long, tokens long, width int, keys binary, displacements binary, fingerprints binary, places binary, starts binary, payload binary"


def _sentence_marks(data: np.ndarray) -> np.ndarray:
    """Where a mark such as a comma follows a Latin letter or digit: tokens never span that point."""
    mark = np.isin(data[1:], np.frombuffer(b".,;:!?#$%&*()", np.uint8))
    before = data[:-1]
    plain = ((before | 32) >= 97) & ((before | 32) <= 122) | (before >= 48) & (before <= 57)
    accented = np.zeros(len(before), bool)
    accented[1:] = (data[:-2] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    return mark & (plain | accented)


class Encoder:
    """Encodes texts word by word, remembering the ids of words it has met.

    The tokenizer must treat white space as a separator that no token spans.
    Words of Latin letters alone go straight to its model, if the tokenizer
    spells each such letter the same way anywhere in a word.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.end_id = end_id
        self.model = self.tokenizer.model
        self.spelling = self._spelling()
        self._forget()

    def _spelling(self) -> dict[int, str] | None:
        """How the tokenizer writes each Latin letter for its model; None if that depends on the letters around it."""

        def pieces(text):
            if self.tokenizer.normalizer:
                text = self.tokenizer.normalizer.normalize_str(text)
            return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

        spelling = {ord(letter): "".join(pieces(letter)) for letter in _LATIN}
        return spelling if pieces(_LATIN) == [_LATIN.translate(spelling)] else None

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        found, others = [None] * len(words), []
        for i, word in enumerate(words):
            if self.spelling and word.isalpha() and (word.isascii() or not word.strip(_LATIN)):
                found[i] = [token.id for token in self.model.tokenize(word.translate(self.spelling))]
            else:
                others.append(i)
        for i, encoding in zip(others, self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            found[i] = encoding.ids
        return found

    def _forget(self):
        # Hashes of the words met so far in ascending order, and each one's place in the arrays below; a dict would take ten times the memory.
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths = np.array([1], np.int64)
        self.begins = np.array([0], np.int64)
        self.ids = np.array([self.end_id], f"<u{self.width}")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and where each text's begin."""
        if len(self.known) > _CACHED_WORDS:
            self._forget()
        words = Words(texts, lower=False, breaks=_sentence_marks)
        distinct, sample, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        met = np.searchsorted(self.known, distinct, "right") > at
        numbers = np.full(len(distinct), -1)
        numbers[met] = self.numbers[at[met]]
        new = np.flatnonzero(~met)
        if len(new):
            found = self._word_ids([words.text(i) for i in sample[new].tolist()])
            lengths = np.array([len(x) for x in found], np.int64)
            numbers[new] = len(self.lengths) + np.arange(len(new))
            self.known, self.numbers = np.insert(self.known, at[new], distinct[new]), np.insert(self.numbers, at[new], numbers[new])
            self.begins = np.concatenate((self.begins, len(self.ids) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.ids = np.concatenate((self.ids, np.array([i for x in found for i in x], self.ids.dtype)))
        sequence = np.insert(numbers[place], words.first[1:], 0)
        lengths = self.lengths[sequence]
        after = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.begins[sequence] - (after - lengths), lengths) + np.arange(after[-1] if len(after) else 0)]
        ends = after[words.first[1:] + np.arange(len(texts))]
        return ids, np.concatenate(([0], ends))


@lru_cache(1)
def _encoder(tokenizer_file: str, end_id: int) -> Encoder:
    """One encoder per Python worker: the tasks it runs share the words met so far."""
    return Encoder(tokenizer_file, end_id)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements, and the key number each slot holds, for distinct 64-bit keys."""
    count = len(keys)
    hashes = mix(keys.astype(np.int64).view(np.uint64))
    buckets = (hashes % np.uint64(count // 3 + 1)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets, minlength=count // 3 + 1)
    begin = np.concatenate(([0], np.cumsum(sizes)))
    displacements = np.zeros(len(sizes), np.int64)
    slots = np.full(count, -1, np.int64)
    for bucket in np.argsort(-sizes, kind="stable"):
        own = order[begin[bucket] : begin[bucket + 1]]
        if len(own) < 2:
            break
        trial = 0
        while True:
            trial += 1
            at = _slots(hashes[own], np.full(len(own), trial), count)
            if (slots[at] < 0).all() and len(set(at.tolist())) == len(own):
                break
        slots[at] = own
        displacements[bucket] = trial
    single = np.flatnonzero(sizes == 1)
    free = np.flatnonzero(slots < 0)
    slots[free] = order[begin[single]]
    displacements[single] = -1 - free
    return displacements, slots


def _slots(hashes: np.ndarray, displacements: np.ndarray, count: int) -> np.ndarray:
    moved = (mix(hashes + displacements.astype(np.int64).view(np.uint64)) % np.uint64(max(count, 1))).astype(np.int64)
    return np.where(displacements < 0, -1 - displacements, moved)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64) ^ np.uint64(0xA5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One stored shard: ``shard[doc_id]`` is the list of id arrays stored under that key."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], f"<u{row['width']}")
        self.keys = np.frombuffer(row["keys"], np.int64)
        self.displacements = np.frombuffer(row["displacements"], np.int64)
        self.fingerprints = np.frombuffer(row["fingerprints"], np.uint32)
        self.places = np.frombuffer(row["places"], np.int64)
        self.starts = np.frombuffer(row["starts"], np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's first document, -1 for a key that is not stored."""
        hashes = mix(keys.astype(np.int64).view(np.uint64))
        slots = _slots(hashes, self.displacements[(hashes % np.uint64(len(self.displacements))).astype(np.int64)], len(self.places))
        return np.where(self.fingerprints[slots] == _fingerprints(keys), self.places[slots], -1)

    def __getitem__(self, key: int) -> list[np.ndarray]:
        place = int(self.find(np.array([key]))[0])
        found = []
        while 0 <= place < len(self.keys) and self.keys[place] == key:
            found.append(self.ids[self.starts[place] : self.starts[place + 1]])
            place += 1
        return found


def _shard(keys: list[np.ndarray], pieces: list[np.ndarray], counts: list[np.ndarray], width: int) -> dict:
    ids, keys = np.concatenate(pieces), np.concatenate(keys)
    distinct, places = np.unique(keys, return_index=True)
    displacements, slots = build_index(distinct)
    return {
        "first_id": int(keys[0]), "last_id": int(keys[-1]), "tokens": len(ids), "width": width, "keys": keys.tobytes(),
        "displacements": displacements.tobytes(), "fingerprints": _fingerprints(distinct[slots]).tobytes(), "places": places[slots].astype(np.int64).tobytes(),
        "starts": np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int64).tobytes(), "payload": ids.tobytes(),
    }


def write_token_shards(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every whole text and write the shards in ascending ``doc_id`` order.

    Null texts are empty and hold the end id alone; rows with a null
    ``doc_id`` are left out.  Rows that share a ``doc_id`` stay together.
    """
    schema = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind]) for name, kind in (x.split() for x in _SCHEMA.split(", "))])

    def run(batches):
        encoder = _encoder(tokenizer_file, end_id)
        keys, pieces, counts, held = [], [], [], 0
        for batch in (part for whole in batches for part in text_slices(whole)):
            own = batch.column("doc_id").to_numpy()
            ids, begin = encoder.encode(batch.column("text"))
            if held >= SHARD_TOKENS and own[0] != keys[-1][-1]:
                yield pa.RecordBatch.from_pylist([_shard(keys, pieces, counts, encoder.width)], schema)
                keys, pieces, counts, held = [], [], [], 0
            keys.append(own)
            pieces.append(ids)
            counts.append(np.diff(begin))
            held += len(ids)
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(keys, pieces, counts, encoder.width)], schema)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, _SCHEMA).write.parquet(folder)


def token_shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards back: per document its start among all ids, its number of ids and their checksum.

    Every document is found through its shard's index.
    """
    shards = spark.read.schema(_SCHEMA).parquet(folder)
    starts = shards.select("first_id", (F.sum("tokens").over(Window.orderBy("first_id")) - F.col("tokens")).alias("before"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                distinct, repeats = np.unique(shard.keys, return_counts=True)
                found = np.repeat(shard.find(distinct), repeats) + np.arange(len(shard.keys)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                ids = shard.ids.astype("<u4")
                a, b = shard.starts[found], shard.starts[found + 1]
                sums = [zlib.crc32(ids[i:j]) for i, j in zip(a.tolist(), b.tolist())]
                yield pa.record_batch({"first_id": pa.array(np.full(len(a), row["first_id"])), "doc_id": pa.array(shard.keys[found]), "start": pa.array(a), "n_tokens": pa.array(b - a), "ids_crc32": pa.array(sums, pa.int64())})

    found = shards.mapInArrow(run, "first_id long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(starts, "first_id").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def find_tokens(spark: SparkSession, folder: str, doc_id: int) -> list[np.ndarray]:
    """The id arrays stored for one document; only shards whose range covers it are read."""
    rows = spark.read.schema(_SCHEMA).parquet(folder).where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))).toLocalIterator()
    return [ids for row in rows for ids in Shard(row.asDict())[doc_id]]
