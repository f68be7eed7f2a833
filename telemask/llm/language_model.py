"""Stupid-backoff scores of documents against the rest of the corpus.

A word's score is the count of its n-gram over that of the n-gram's context;
where the n-gram is unknown, it is ``BACKOFF`` times the score with a context
one word shorter. A document's own n-grams do not count for it, so the score
tells how well the other documents predict it; copies predict each other.

It is a join of three relations, in packed rows: each group of documents sends
its distinct n-grams with their counts to the task that their hash names; there
they add up to that part of the count table; and the counts of n-grams that
occur in several documents are joined back to the groups' n-grams, whose scores
are summed per document. This is done order by order: an n-gram is only looked
for if both shorter ones in it are known from other documents, since it cannot
be known otherwise.

N-grams are told apart by 40 bits of a hash within a task and by 48 within a group, both of
bounded size. A null text or one without words has 0 words and score 0. Rows
that repeat a doc_id count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.llm.packing import by_bucket, in_groups, long, packed_table, restored, short, squeezed, unpacked
from telemask.llm.text import BASE, mix, pieces, stretches, words
from telemask.sources.tables import read_table

ORDER = 3
BACKOFF = 0.4
KEY_BYTES = 5


def grams(hashes: np.ndarray, at: np.ndarray, order: int) -> list[np.ndarray]:
    """For each order from 1 on, the hash of the n-gram that ends at each word; 0 where the text is too short."""
    place = np.arange(len(hashes)) - np.repeat(at[:-1], np.diff(at))
    out = [hashes]
    for n in range(1, order):
        before = np.concatenate([[np.uint64(0)], out[-1][:-1]])[: len(hashes)]
        out.append(np.where(place >= n, mix(before * np.uint64(BASE) + hashes), np.uint64(0)))
    return out


class Known:
    """The n-grams of a group's documents, and their counts in other documents as far as tasks have answered."""

    def __init__(self, texts: pa.Array, answers: pa.Table, order: int, parts: int):
        found = [words(texts[a:b]) for a, b in stretches(texts)]
        hashes = np.concatenate([h for h, _ in found])
        self.at = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(at) for _, at in found]))])
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.at))
        self.counts: list[np.ndarray] = []
        levels = set(answers["level"].to_pylist())
        for n, gram in enumerate(grams(hashes, self.at, order)):
            worth = gram != 0
            if n:  # both shorter ones must be known
                worth &= (self.counts[-1] > 0) & (self.before(self.counts[-1]) > 0)
            where = np.flatnonzero(worth)
            # Sorted by n-gram and document: one number holds 48 bits of the hash and the document's place.
            both = (gram[where] << np.uint64(16)) | self.row[where].astype(np.uint64)
            order_ = np.argsort(both)
            both = both[order_]
            pair = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])[: len(both)])
            own = np.diff(np.append(pair, len(both)))
            key = both[pair] >> np.uint64(16)
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
            self.keys, self.docs = key[first], np.diff(np.append(first, len(key)))
            self.own = np.add.reduceat(own, first) if len(first) else first
            self.order, self.buckets = by_bucket(self.keys >> np.uint64(20), parts)
            if n not in levels:
                if len(first):
                    break
                self.counts.append(np.zeros(len(hashes), np.int64))
                continue
            totals = np.zeros(len(first), np.int64)
            totals[self.order] = np.concatenate(restored(answers.filter(pc.equal(answers["level"], n)).sort_by("bucket")["totals"], np.uint32))
            others = (np.repeat(totals, self.docs) - own).clip(min=0)
            counts = np.zeros(len(hashes), np.int64)
            counts[where[order_]] = np.repeat(others, own)
            self.counts.append(counts)

    def before(self, values: np.ndarray) -> np.ndarray:
        """The values of the word before each word, 0 at the start of a text."""
        out = np.concatenate([[0], values[:-1]])[: len(values)]
        out[self.at[:-1][np.diff(self.at) > 0]] = 0
        return out


def count_words(docs: DataFrame) -> int:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array([words(batch["text"])[1][-1]], pa.int64())], ["n"])

    return docs.select("text").mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Per row of ``docs``: its words, the sum of their log10 scores, and how many
    were found with an n-gram of full order."""
    grouped, n_parts = in_groups(docs)
    total = count_words(docs)
    sent_rows = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), *((c, pa.binary()) for c in ("keys", "counts", "shared"))])
    answer_rows = pa.schema([("part", pa.int64()), ("bucket", pa.int32()), ("level", pa.int32()), ("totals", pa.binary())])
    answer_kind = "part long, bucket int, level int, totals binary"

    def send(level: int):
        def run(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not table.num_rows:
                return packed_table([], sent_rows)
            known = Known(unpacked(table)[1], answers, level + 1, n_parts)
            keys, counts, shared = known.keys[known.order], known.own[known.order].astype(np.uint32), known.docs[known.order] > 1
            return packed_table([(bucket, table["part"][0].as_py(), short(keys[a:b], KEY_BYTES), squeezed(counts[a:b]), squeezed(shared[a:b]))
                                 for bucket, a, b in known.buckets], sent_rows)
        return run

    def count(level: int):
        def run(table: pa.Table) -> pa.Table:
            """This task's part of the count table, for each group's n-grams: 0 for those of a single document."""
            keys, parts = long(table["keys"], KEY_BYTES), restored(table["shared"], bool)
            counts, shared = np.concatenate(restored(table["counts"], np.uint32)), np.concatenate(parts)
            order_ = np.argsort(keys)
            first = np.flatnonzero(np.concatenate([[True], keys[order_][1:] != keys[order_][:-1]]))
            groups = np.diff(np.append(first, len(keys)))
            known = (groups > 1) | np.logical_or.reduceat(shared[order_], first)
            totals = np.zeros(len(keys), np.uint32)
            totals[order_] = np.repeat(np.where(known, np.add.reduceat(counts[order_].astype(np.int64), first), 0).clip(max=2**32 - 1), groups)
            ends = np.cumsum([len(x) for x in parts])
            return packed_table([(part, table["bucket"][0].as_py(), level, squeezed(totals[a:b]))
                                 for part, a, b in zip(table["part"].to_pylist(), np.append(0, ends[:-1]).tolist(), ends.tolist())], answer_rows)
        return run

    answers = docs.sparkSession.createDataFrame([], answer_kind)
    for level in range(order):
        sent = grouped.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
            send(level), "bucket int, part long, keys binary, counts binary, shared binary")
        answers = answers.union(sent.groupBy("bucket").applyInArrow(count(level), answer_kind))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = unpacked(table)
        known = Known(texts, answers, order, n_parts)
        n_words, counts = np.diff(known.at), known.counts
        others = np.maximum(total - n_words, 1)[known.row]
        out = np.log10(np.maximum(counts[0], 0.5) / others) + (order - 1) * np.log10(BACKOFF)
        for n in range(1, order):
            found = counts[n] > 0
            out[found] = np.log10(counts[n][found] / known.before(counts[n - 1])[found]) + (order - 1 - n) * np.log10(BACKOFF)
        full = np.bincount(known.row, counts[-1] > 0, len(n_words)).astype(np.int64)
        return pa.Table.from_arrays([ids, pa.array(n_words), pa.array(np.bincount(known.row, out, len(n_words))), pa.array(full)],
                                    names=["doc_id", "n_words", "log_score", "n_full"])

    return grouped.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, "doc_id long, n_words long, log_score double, n_full long")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, in all and per word."""
    return backoff_scores(read_table(spark, folder, "documents")).withColumn(
        "mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
