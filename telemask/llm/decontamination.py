"""Benchmark decontamination by greedy string tiling.

A benchmark item has leaked into a document if at least ``COVERAGE`` of its
words are covered by tiles: longest common runs of at least ``TILE_WORDS``
words that overlap in neither text. Since tiles may lie anywhere, an item whose
sentences were put in another order is found as well.

All five-word seeds of the benchmark travel to the documents; only items whose
seeds could reach the coverage are tiled. There, Karp-Rabin hashes of all free
stretches find the longest common run, which is marked, again and again. A
benchmark of over ``BLOCK_BYTES`` of text is worked through in blocks, so a
task's memory does not grow with it.

Null or wordless texts match nothing; neither do items of fewer than
``TILE_WORDS`` words, which chance alone would find. Repeated documents are
judged one by one, repeated benchmark rows once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from telemask.llm.storage import saved
from telemask.llm.text import BASE, pieces, powers, shingles, slice_hashes, words
from telemask.sources.tables import read_table

TILE_WORDS = 5
COVERAGE = 0.5
BLOCK_BYTES = 32 << 20


def window_hashes(symbols: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and Karp-Rabin hash of every window of ``size`` free symbols."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[size:] == taken[: len(taken) - size]) if size < len(taken) else np.zeros(0, np.int64)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers(BASE, len(symbols)), dtype=np.uint64)])
    return starts, slice_hashes(prefix, starts, starts + size)


def tiles(doc: np.ndarray, item: np.ndarray, doc_free: np.ndarray, shortest: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (place in doc, place in item, words), longest first.

    ``doc_free`` marks the words of ``doc`` that may belong to a tile.
    """
    doc_free, item_free, found, longest = doc_free.copy(), np.ones(len(item), bool), [], len(item)
    while True:
        low, high = shortest - 1, longest  # common runs of `low` words exist; the longest has at most `high`
        while low < high:
            size = (low + high + 1) // 2
            if np.isin(window_hashes(item, item_free, size)[1], window_hashes(doc, doc_free, size)[1]).any():
                low = size
            else:
                high = size - 1
        if low < shortest:
            return found
        longest = low
        at_doc, doc_hashes = window_hashes(doc, doc_free, low)
        places: dict[int, list[int]] = {}
        for place, h in zip(at_doc.tolist(), doc_hashes.tolist()):
            places.setdefault(h, []).append(place)
        for j, h in zip(*(x.tolist() for x in window_hashes(item, item_free, low))):
            for i in places.get(h, ()):
                if item_free[j : j + low].all() and doc_free[i : i + low].all():
                    item_free[j : j + low] = doc_free[i : i + low] = False
                    found.append((i, j, low))


class Index:
    """Word hashes and seeds of a block of benchmark items."""

    def __init__(self, items: pa.Table):
        self.ids, texts = items["item_id"].to_pylist(), items["text"].combine_chunks()
        self.words, self.at = words(texts if isinstance(texts, pa.Array) else pa.array([], pa.string()))
        seeds, starts = shingles(self.words, self.at, TILE_WORDS)
        owner = np.repeat(np.arange(len(self.ids)), np.diff(starts))
        keep = np.diff(self.at)[owner] >= TILE_WORDS
        place = np.arange(len(seeds)) - starts[owner]
        order = np.argsort(seeds[keep], kind="stable")
        self.seeds, self.owner, self.place = seeds[keep][order], owner[keep][order], place[keep][order]
        self.likely = np.zeros(1 << 22, bool)
        self.likely[(self.seeds & np.uint64(2**22 - 1)).astype(np.int64)] = True

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
        """(row, item, tiles) for each item that is covered by a text."""
        hashes, at = words(texts)
        grams, starts = shingles(hashes, at, TILE_WORDS)
        hit = np.flatnonzero(self.likely[(grams & np.uint64(2**22 - 1)).astype(np.int64)])
        left = np.searchsorted(self.seeds, grams[hit], "left")
        times = np.searchsorted(self.seeds, grams[hit], "right") - left
        seed = np.repeat(left, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        gram = np.repeat(hit, times)
        row = np.searchsorted(starts, gram, "right") - 1
        pair = row * len(self.ids) + self.owner[seed]
        order = np.argsort(pair, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
            if not len(group):
                continue
            r, i = divmod(int(pair[group[0]]), len(self.ids))
            item = self.words[self.at[i] : self.at[i + 1]]
            reached = np.zeros(len(item), bool)
            for k in range(TILE_WORDS):
                reached[self.place[seed[group]] + k] = True
            if reached.sum() < COVERAGE * len(item):
                continue
            places = np.unique(gram[group]) - starts[r]
            near = np.unique((places[:, None] + np.arange(-1, TILE_WORDS + 1)).clip(0, at[r + 1] - at[r] - 1))
            free = np.zeros(at[r + 1] - at[r], bool)
            for k in range(TILE_WORDS):
                free[places + k] = True
            # Only the words around seeds, with one blocked word between separate stretches.
            found = tiles(hashes[at[r] : at[r + 1]][near], item, free[near])
            if sum(n for _, _, n in found) >= COVERAGE * len(item):
                yield r, i, [(int(near[a]), b, n) for a, b, n in found]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes of the whole benchmark, each of a bounded amount of text."""
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        yield Index((items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items).toArrow())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it contains: how many of the
    item's words are covered, and by which tiles (word positions)."""
    kind = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = (f"doc_id {kind[0]}, item_id {kind[1]}, item_words int, covered_words int, coverage double, "
              "tiles array<struct<doc_at: int, item_at: int, words: int>>")
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    tile = pa.list_(pa.struct([("doc_at", pa.int32()), ("item_at", pa.int32()), ("words", pa.int32())]))

    def search(index: Index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                found = list(index.leaks(batch["text"]))
                if found:
                    size = np.array([index.at[i + 1] - index.at[i] for _, i, _ in found])
                    covered = np.array([sum(n for _, _, n in t) for _, _, t in found])
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array([r for r, _, _ in found])), pa.array([index.ids[i] for _, i, _ in found], item_type),
                         pa.array(size, pa.int32()), pa.array(covered, pa.int32()), pa.array(covered / size),
                         pa.array([[dict(zip(("doc_at", "item_at", "words"), x)) for x in t] for _, _, t in found], tile)],
                        ["doc_id", "item_id", "item_words", "covered_words", "coverage", "tiles"])
        return run

    out = None
    for index in benchmark_blocks(benchmark):
        part = docs.select("doc_id", "text").mapInArrow(search(index), schema)
        out = part if out is None else saved(out, "leaks").union(part)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    def keep(index: Index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[r for r, _, _ in index.leaks(batch["text"])]] = False
                yield batch.filter(pa.array(clean))
        return run

    for k, index in enumerate(benchmark_blocks(benchmark)):
        docs = (saved(docs, "clean") if k else docs).mapInArrow(keep(index), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, whole or rearranged."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).select(
        "doc_id", "item_id", "item_words", "covered_words", "coverage")
