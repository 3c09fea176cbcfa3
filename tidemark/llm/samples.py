"""Held-out marks and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def drawn_per_label(rows: DataFrame, label: str, each: int) -> tuple[DataFrame, dict]:
    """(doc_id, label) of about ``each`` rows of every label, or all it has, and every label's number of rows.

    A row is drawn by a hash of its id, at a rate that follows from its label's
    count, so a rare label is as well covered on large tables as on small ones.
    A repeated id is drawn once, with its greatest label.
    """
    rows = rows.select("doc_id", label).where(f"doc_id is not null and {label} is not null")
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows, counts
    rates = rows.sparkSession.createDataFrame([(name, each / n) for name, n in counts.items()], StructType([rows.schema[label], StructField("rate", DoubleType())]))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = rows.join(F.broadcast(rates), label).where(place < F.col("rate"))
    return drawn.groupBy("doc_id").agg(F.max(label).alias(label)), counts


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, each: int) -> tuple[DataFrame, dict]:
    """(doc_id, text, label) of about ``each`` documents of every label, and every label's number of rows.

    The ids are few enough to broadcast, so no text is shuffled.
    """
    drawn, counts = drawn_per_label(labels, label, each)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), counts
