"""Document fingerprints: every shingle hash up to a fixed threshold.

A sketch keeps the hashes of a text's five-word shingles that lie in the lowest
``1 / SCALE`` of all 64-bit values. Since the threshold is the same for all
texts, a sketch grows with its text, the sketch of two texts together is the
union of theirs, and the share of a short text's hashes found in a long one
estimates how much of it the long one contains. ``SCALE`` is 1, which keeps all
hashes: any larger one leaves some short texts without a hash to compare.

All of it is column expressions. A text of fewer than five words has one
shingle, one without words has none; a null text counts as empty. A fingerprint also
names the text's exact content, so texts without words are alike only if they are equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemask.llm.storage import saved
from telemask.sources.tables import read_table

SHINGLE_WORDS = 5
SCALE = 1
THRESHOLD = -(2**63) + 2**64 // SCALE - 1


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column) -> Column:
    """Ascending distinct shingle hashes up to the threshold, as array<long>."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashes = once(words, lambda w: F.transform(
        F.slice(F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1))), 1, F.size(w)),
        lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS))))
    return F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h <= THRESHOLD)))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts taken together."""
    return F.array_sort(F.array_union(a, b))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has too (0 if nothing was kept)."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise(F.lit(0.0))


def fingerprint(content: Column, kept: Column) -> Column:
    """A sketch as text: the hash of the whole text, then the kept hashes."""
    return F.concat_ws(":", F.lower(F.hex(content)), F.array_join(F.transform(kept, lambda h: F.lower(F.hex(h))), "."))


def likeness(content_a: Column, a: Column, content_b: Column, b: Column) -> Column:
    return F.when(content_a == content_b, F.lit(1.0)).otherwise(containment(a, b))


def neighbours(docs: DataFrame) -> DataFrame:
    """(doc_id, user_id): each document and the one before it in descending order of
    doc_id; the first one's is the last.

    Ids are ordered part by part; only one row for each part is ordered at once.
    """
    ids = saved(docs.select("doc_id").distinct().repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ids")
    lowest = ids.groupBy("part").agg(F.struct(F.min("doc_id").alias("doc_id")).alias("lowest"))
    around = Window.orderBy("part")
    edges = lowest.select("part", F.coalesce(F.lead("lowest").over(around), F.first("lowest").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("above"))
    above = F.lead(F.struct("doc_id")).over(Window.partitionBy("part").orderBy("doc_id"))
    return (ids.withColumn("near", above).join(edges, "part")
            .select("doc_id", F.coalesce("near", "above").getField("doc_id").alias("user_id")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, whose second half is replaced
    by the beginning of the next document's text (in descending order of doc_id; after
    the last one comes the first), with the likeness of both and to the next text.

    Where rows repeat a doc_id, each of them meets each text of the next one; rows
    without a doc_id have no place in the order and are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = saved(neighbours(texts), "order")
    heads = texts.join(order, "doc_id").select(
        F.col("user_id").alias("doc_id"), F.col("text").alias("next_text"))
    n = F.char_length("text")
    edited = texts.join(heads, "doc_id").withColumn(
        "edited", F.expr("concat(left(text, char_length(text) - char_length(text) div 2), left(next_text, int(char_length(text) div 2)))"))
    kept = edited.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         F.xxhash64("text").alias("content"), sketch(F.col("text")).alias("kept"),
                         F.xxhash64("edited").alias("edited_content"), sketch(F.col("edited")).alias("edited_kept"),
                         F.xxhash64("next_text").alias("next_content"), sketch(F.col("next_text")).alias("next_kept"))
    c = F.col
    return kept.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(c("content"), c("kept")).alias("fingerprint"),
        fingerprint(c("edited_content"), c("edited_kept")).alias("edited_fingerprint"),
        likeness(c("content"), c("kept"), c("edited_content"), c("edited_kept")).alias("near_edited"),
        likeness(c("content"), c("kept"), c("next_content"), c("next_kept")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and how they hold up when half of the text changes."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
