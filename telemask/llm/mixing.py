"""Mix sources to target weights, exactly and reproducibly.

Each source is to give its weighted share of all words, but no more than
``MOST_REPEATS`` times what it has; what it cannot give is shared among the
others by weight. A source's documents lie in an order permuted by a hash of
doc_id. The mix takes whole passes over that order and then its beginning, so
the source gives its target to the word and only one document is cut.

The passes are dealt to output shards in blocks of ``BLOCK_WORDS`` words (fewer in
a small corpus, so that every shard gets some, and more in one of trillions). A
splitting tree halves the shards again and again and draws how many of each
source's blocks go left from a multivariate hypergeometric distribution: every
shard is a fair sample of the whole mix, and the quotas add up exactly. Within
a source, each shard gets its own stretch of the permuted blocks, and documents
are shuffled inside their shard.

Only figures per source (and per shard and source) are held by the driver:
sources are things with a weight, far fewer than documents. Running positions
within a source are summed over slices of about ``SLICE_DOCS`` documents, so a
source with most of the rows is spread over many tasks.

A null source is a source; a null, empty or blank text has no words and is
never taken. Rows that repeat a doc_id are planned once, by their longest text,
and each of them is taken as planned.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemask.llm.storage import row_key, saved
from telemask.llm.text import pieces
from telemask.sources.tables import read_table

MOST_REPEATS = 3
BLOCK_WORDS = 1 << 14
SHARD_WORDS = 1 << 27
#: Output shards of a small corpus; larger ones have one per SHARD_WORDS.
LEAST_SHARDS = 64
#: Blocks that can be drawn from at once.
MOST_BLOCKS = 1 << 29
SLICE_DOCS = 256
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Share:
    """What one source gives: target words, whole passes, words of the last pass, blocks of each pass."""
    size: int
    target: float
    passes: int
    rest: int
    blocks: int
    last_blocks: int
    block_words: int
    until: np.ndarray | None = None  # of its permuted blocks, where each shard's stretch ends


def targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size."""
    out, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * level > most * sizes[i]]
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else weights[i] * level
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= set(full)
    return out


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """(shards x sources) block counts: rows are even in total, columns sum to ``blocks``."""
    if shards == 1:
        return blocks[None]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(blocks - taken, shards - left, rng)])


def repeating_weights(sources: list[str | None]) -> list[float]:
    """5, 2, 1 and again, in the order of the sources' names."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def plan_shares(sizes: dict[str | None, int], weigh: Callable[[list[str | None]], list[float]], shard_words: int, seed: int) -> dict[str | None, Share]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    shares, total = {}, sum(sizes.values())
    block = max(1, min(BLOCK_WORDS, total // LEAST_SHARDS**2), math.ceil(total / (MOST_BLOCKS // 2)))
    for name, target in zip(names, targets([sizes[n] for n in names], weigh(names))):
        size, words = sizes[name], round(target)
        passes, rest = divmod(words, size) if size else (0, 0)
        shares[name] = Share(size, target, passes, rest, math.ceil(size / block), math.ceil(rest / block), block)
    if names:
        blocks = np.array([s.passes * s.blocks + s.last_blocks for s in shares.values()], np.int64)
        shards = max(1, min(LEAST_SHARDS, int(blocks.sum())), math.ceil(total / shard_words))
        for share, until in zip(shares.values(), np.cumsum(split_quotas(blocks, shards, np.random.default_rng(seed)), axis=0).T):
            share.until = until
    return shares


def permuted(block: np.ndarray, n: int) -> np.ndarray:
    """A fixed permutation of the numbers below n."""
    step = next(k for k in range(int(n * 0.618) + 1, 2 * n + 2) if math.gcd(k, n) == 1)
    return (block * step + n // 3) % n


def plan_mix(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]] = repeating_weights,
             shard_words: int = SHARD_WORDS, seed: int = 7) -> DataFrame:
    """One row per doc_id: its words, its source's words and target, and its takes:
    for each time it is taken the number of words, the output shard and its place there."""
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                  .groupBy("doc_id").agg(F.max_by("source", "size").alias("source"), F.max("size").alias("size"))
                  .withColumn("key", F.xxhash64("doc_id", F.lit(seed))), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    shares = plan_shares({r["source"]: r["size"] for r in totals}, weigh, shard_words, seed)
    most_docs = max((r["docs"] for r in totals), default=1)
    sliced = sized.withColumn("slice", F.pmod(F.shiftright("key", 20), F.lit(math.ceil(most_docs / SLICE_DOCS))))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("slice").alias("part"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))).select(
        "doc_id", "source", "size", (F.col("start") + F.col("before")).alias("start"), "key")

    take = pa.struct([("words", pa.int64()), ("shard", pa.int32()), ("place", pa.int64())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, start, key = (batch[c].to_numpy() for c in ("size", "start", "key"))
            sources = batch["source"].to_pylist()
            rows, takes = {s: [] for s in set(sources)}, [[] for _ in sources]
            for i, s in enumerate(sources):
                rows[s].append(i)
            for name, own in rows.items():
                share, own = shares[name], np.array(own)
                n = share.passes * share.blocks + share.last_blocks
                for k in range(share.passes + 1):
                    words = size[own] if k < share.passes else np.clip(share.rest - start[own], 0, size[own])
                    hit = np.flatnonzero(words)
                    if len(hit):
                        block = permuted(k * share.blocks + start[own][hit] // share.block_words, n)
                        shard = np.searchsorted(share.until, block, "right")
                        place = key[own][hit] ^ np.int64(k * 0x5851F42D4C957F2D % 2**63)
                        for i, *t in zip(own[hit].tolist(), words[hit].tolist(), shard.tolist(), place.tolist()):
                            takes[i].append(dict(zip(("words", "shard", "place"), t)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["size"], pa.array([shares[s].size for s in sources], pa.int64()),
                 pa.array([shares[s].target for s in sources], pa.float64()), pa.array(takes, pa.list_(take))],
                ["doc_id", "size", "source_size", "target", "takes"])

    return placed.mapInArrow(deal, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, size long, source_size long, "
                                   "target double, takes array<struct<words: long, shard: int, place: long>>")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time a document is
    taken, the cut one shortened, shard by shard and shuffled within each.

    Different texts that share a doc_id, or have none, are planned on their own."""
    plan = plan_mix(docs.select(row_key(docs).alias("doc_id"), "source", "text"), **options).filter(F.size("takes") > 0).select(
        F.col("doc_id").alias("planned_id"), F.struct("size", "takes").alias("mix_plan"))
    names = docs.columns
    held = docs.select(row_key(docs).alias("held_id"), "text", F.struct(*[docs[c] for c in names if c != "text"]).alias("rest"))
    rows = held.join(plan, F.col("held_id") == F.col("planned_id")).select(
        "text", "rest", F.col("mix_plan.size").alias("size"), F.explode("mix_plan.takes").alias("take"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, short = batch["text"], np.flatnonzero(batch["take"].field("words").to_numpy() < batch["size"].to_numpy())
            if len(short):
                texts = texts.to_pylist()
                for i in short.tolist():
                    words = batch["take"][i]["words"].as_py()
                    ends = [m.end() for _, m in zip(range(words), re.finditer(WORD, texts[i] or ""))]
                    texts[i] = (texts[i] or "")[: ends[-1] if ends else 0]
                texts = pa.array(texts, batch["text"].type)
            yield pa.RecordBatch.from_arrays([texts, *(batch[c] for c in ("rest", "take"))], ["text", "rest", "take"])

    whole = rows.mapInArrow(cut, rows.drop("size").schema)
    shard, place = F.col("take.shard"), F.col("take.place")
    return whole.repartitionByRange(shard, place).sortWithinPartitions(shard, place).select(
        *[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in names])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken when sources are mixed 5 : 2 : 1."""
    return plan_mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("takes", F.lit(0).cast("long"), lambda total, take: total + take["words"]).alias("taken"),
        F.col("takes.shard").alias("shards"))
