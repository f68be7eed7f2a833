"""Near-duplicate classes by consistent weighted sampling.

Every text becomes a weighted set of five-word shingles: a shingle weighs its
count in the text times a factor between 1 and ``1 + RARITY`` that grows with
its inverse document frequency. Improved consistent weighted sampling draws, for each of
``BANDS * ROWS`` independent functions, the same (shingle, weight level) from
two texts with a chance equal to their weighted Jaccard similarity. Texts that
agree on a whole band may be alike; those whose exact similarity is ``SIMILARITY``
or more are linked. Linked texts form a class, named by its smallest doc_id.

Copies (the same words in the same order) are put together first and compared once.
Then classes grow in two steps. The first one joins most of a large group of near
copies at little cost: the members of a band are sorted by all their other samples, so
that the most alike ones become neighbours, and the texts of each member and its likeliest
partner among the ``NEIGHBOURS`` before it are compared. The second step leaves nothing
out: in every band that still holds more than one class, each text outside the largest
class is compared with all texts of other classes. Such a band is dealt into cells of a
bounded size, and a cell yields only the links that join classes, fewer than it has texts.

Document frequencies are counted over all documents in ``SLOTS`` hashed slots.
Relative to the number of documents their error does not depend on that
number, and the table has a fixed size.

Texts without words are copies of each other if their characters are the same
(null: empty). Every row gets its class, also where rows repeat a doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.llm.storage import row_key, saved
from telemask.llm.text import BASE, mix, pieces, prefix_hashes, shingles, slice_hashes, utf8, word_spans
from telemask.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
RARITY = 0.2
SLOTS, BLOCK = 1 << 18, 1 << 12
NEIGHBOURS = 100
#: Bands of the first step, enough to join most near copies with few links.
FIRST_BANDS = 3
#: Samples that likely partners share in the first step; of 36, texts 0.8 alike share 29 on average.
SHARED_SAMPLES = 23
#: Shingles on each side of a cell, where a text counts as at least ``LEAST_SIZE``.
CELL_SIZE, LEAST_SIZE = 1_500_000, 150
#: Texts and shingles of a cell that are multiplied at once.
TEXTS_AT_ONCE, SHINGLES_AT_ONCE = 1024, 1024


def weighted_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles (52-bit hashes, ascending) with their counts
    and each row's first one, and two 64-bit hashes of its words in order."""
    data, rows = utf8(texts, lower=True)
    first, last, at = word_spans(data, rows)
    prefix = prefix_hashes(data)
    words = slice_hashes(prefix, first, last)
    hashes, starts = shingles(words, at, SHINGLE_WORDS)
    keys = np.sort((np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts)) << np.uint64(52)) | (hashes >> np.uint64(12)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.concatenate([new, [len(keys)]]))
    owner = (keys[new] >> np.uint64(52)).astype(np.int64)
    place = mix(np.arange(len(words), dtype=np.uint64) - np.repeat(at[:-1], np.diff(at)).astype(np.uint64))
    sums = np.zeros((len(words) + 1, 2), np.uint64)
    np.cumsum(mix(words + place), out=sums[1:, 0])
    np.cumsum(mix(words * np.uint64(BASE) ^ place), out=sums[1:, 1])
    content = sums[at[1:]] - sums[at[:-1]]
    wordless = np.flatnonzero(np.diff(at) == 0)
    content[wordless, 0] = slice_hashes(prefix, rows[:-1][wordless], rows[1:][wordless])
    return keys[new] & np.uint64(2**52 - 1), counts, np.searchsorted(owner, np.arange(len(texts) + 1)), owner, content


def frequency_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's document count (block -1) and document frequencies, in blocks of slots."""
    table, docs = np.zeros(SLOTS, np.int64), 0
    for batch in pieces(batches):
        hashes = weighted_sets(batch["text"])[0]
        table += np.bincount((hashes % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        docs += batch.num_rows
    blocks = [np.array([docs]), *table.reshape(-1, BLOCK)]
    yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(blocks) - 1), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"])


def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["block", "counts"])


def rarity(docs: DataFrame) -> np.ndarray:
    """The weight factor of each slot, from all documents; SLOTS numbers, whatever the input."""
    kind = "block int, counts binary"
    blocks = docs.select("text").mapInArrow(frequency_slots, kind).repartition(SLOTS // BLOCK, "block").mapInArrow(add_blocks, kind)
    rows = {r["block"]: np.frombuffer(r["counts"], np.int64) for r in blocks.collect()}
    n = max(1, int(rows.pop(-1, np.zeros(1))[0]))
    share = np.concatenate([rows[b] for b in sorted(rows)]) / n if rows else np.ones(SLOTS)
    least = 1e-4
    return (1 + RARITY * np.log(1 / share.clip(least, 1)) / np.log(1 / least)).astype(np.float32)


def sample_minima(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Consistent weighted samples: n 32-bit values a row (rows without shingles: 0).

    For a shingle of weight S: r and c are Gamma(2, 1), b is uniform, all from
    its hash; t = floor(ln S / r + b), and the sample is the shingle with the
    least ln c - r (t - b + 1). That least value depends only on the shingle
    and t, so it stands for both.
    """
    out = np.zeros((len(starts) - 1, n), np.uint32)
    filled = np.flatnonzero(np.diff(starts))
    if not len(filled):
        return out
    low, scale = np.uint64(0xFFFFFF), np.float32(2.0**-24)
    uniform = lambda bits: ((bits & low).astype(np.float32) + np.float32(0.5)) * scale
    log_weight = np.log(weights)
    for i in range(n):
        a = mix(hashes + np.uint64((i + 1) * BASE % 2**64))
        b = (a ^ (a >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        r = -np.log(uniform(a) * uniform(a >> np.uint64(24)))
        c = -np.log(uniform(b >> np.uint64(16)) * uniform(b >> np.uint64(40)))
        shift = ((a >> np.uint64(48)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-16)
        level = np.floor(log_weight / r + shift)
        out[filled, i] = np.minimum.reduceat(np.log(c) - r * (level - shift + 1), starts[:-1][filled]).view(np.uint32)
    return out


def signatures(docs: DataFrame, factors: np.ndarray) -> DataFrame:
    """doc_id, copy_key (equal for the same words in order), one hash per band, one byte per sample and the number of shingles."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes, counts, starts, _, content = weighted_sets(batch["text"])
            weights = counts.astype(np.float32) * factors[(hashes % np.uint64(SLOTS)).astype(np.int64)]
            minima = sample_minima(hashes, weights, starts, BANDS * ROWS).astype(np.uint64).reshape(-1, BANDS, ROWS)
            samples = mix(minima).astype(np.uint8).reshape(len(minima), -1)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), minima.shape[:2]).copy()
            for j in range(ROWS):
                bands = mix(bands * np.uint64(BASE) + minima[:, :, j])
            bands[np.diff(starts) == 0] = mix(bands[np.diff(starts) == 0] + content[np.diff(starts) == 0, :1])
            values = pa.array(bands.astype(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([c.tobytes() for c in content], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, BANDS), pa.int32()), values),
                 pa.array([x.tobytes() for x in samples], pa.binary()), pa.array(np.diff(starts), pa.int64())],
                ["doc_id", "copy_key", "bands", "samples", "size"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, copy_key binary, bands array<long>, samples binary, size long")


def similarity(a: pa.Array, b: pa.Array, factors: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of texts pair by pair."""
    sides = []
    for texts in (a, b):
        hashes, counts, _, owner, _ = weighted_sets(texts)
        sides.append(((owner.astype(np.uint64) << np.uint64(52)) | hashes, counts * factors[(hashes % np.uint64(SLOTS)).astype(np.int64)].astype(float), owner))
    (ka, wa, oa), (kb, wb, ob) = sides
    total = np.bincount(oa, wa, len(a)) + np.bincount(ob, wb, len(a))
    _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    shared = np.bincount(oa[ia], np.minimum(wa[ia], wb[ib]), len(a))
    return shared / np.maximum(total - shared, 1e-9)


def verified(pairs: DataFrame, docs: DataFrame, factors: np.ndarray) -> DataFrame:
    """Those (a, b) whose texts are at least SIMILARITY alike."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(pieces(batches, "text_a"), "text_b"):
            yield batch.select(["a", "b"]).filter(pa.array(similarity(batch["text_a"], batch["text_b"], factors) >= SIMILARITY))

    # Written first, so that the planner knows the sizes: texts are only shuffled if many are compared.
    compared = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    texts = saved(docs.join(compared, "doc_id", "left_semi"), "texts")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def best_matches(rows: tuple[np.ndarray, ...], known: int) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted (band, doc, samples) row from ``known`` on, its likeliest partner before it.

    Texts that are alike but further apart are linked by ``links_between_classes``, which compares them all.
    """
    band, doc, samples = rows
    at, best, partner = np.arange(max(known, 1), len(band)), np.full(len(band), SHARED_SAMPLES - 1), np.full(len(band), -1)
    for distance in range(1, NEIGHBOURS + 1):
        at = at[at >= distance]
        at = at[band[at] == band[at - distance]]  # bands are contiguous
        if not len(at):
            break
        shared = (samples[at] == samples[at - distance]).sum(1)
        better = (shared > best[at]) & (doc[at] != doc[at - distance])
        best[at[better]], partner[at[better]] = shared[better], at[better] - distance
    row = np.flatnonzero(partner >= 0)
    return doc[row], doc[partner[row]]


def likely_pairs(signed: DataFrame) -> DataFrame:
    """(a, b), a > b: each text and its likeliest partner in each of the first bands."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            samples = np.frombuffer(b"".join(batch["samples"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            rows = (batch["band"].to_numpy(), batch["doc_id"].to_numpy(), samples)
            known = len(tail[0]) if tail else 0
            rows = tuple(np.concatenate(both) for both in zip(tail, rows)) if tail else rows
            a, b = best_matches(rows, known)
            tail = tuple(x[-NEIGHBOURS:] for x in rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    rows = signed.select("doc_id", "samples", F.posexplode(F.slice("bands", 1, FIRST_BANDS)).alias("i", "band"))
    # The band's own samples are equal; the order begins with those after them.
    turned = F.concat(F.expr(f"substring(samples, i * {ROWS} + 1)"), F.expr(f"substring(samples, 1, i * {ROWS})"))
    return (rows.select("band", "doc_id", turned.alias("samples"))
            .repartitionByRange("band", "samples", "doc_id").sortWithinPartitions("band", "samples", "doc_id")
            .mapInArrow(pair, "a long, b long").distinct())


def cells(signed: DataFrame, labels: DataFrame) -> DataFrame:
    """(cell, doc_id, label, host, guest): all texts of the bands that hold more than one class.

    Guests are to be compared with the hosts of their cell. Every text is a host and
    those outside the band's largest class are guests, so that each two texts of
    different classes meet. A large band has a cell for each block of hosts and block of guests.
    """
    rows = signed.select("doc_id", F.greatest("size", F.lit(LEAST_SIZE)).alias("size"), F.explode("bands").alias("band"))
    rows = rows.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    mixed = rows.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("band")
    rows = saved(rows.join(mixed, "band", "left_semi"), "mixed-bands")
    blocks = lambda size: F.ceil(size / CELL_SIZE)
    bands = (rows.groupBy("band", "label").agg(F.sum("size").alias("size")).groupBy("band")
             .agg(F.max_by("label", "size").alias("largest"), blocks(F.sum("size")).alias("hosts"),
                  blocks(F.sum("size") - F.max("size")).alias("guests")))
    rows = rows.join(bands, "band").withColumn("outside", F.col("label") != F.col("largest")).withColumn("whole", F.expr("hosts = 1 AND guests = 1"))
    block = lambda side: F.pmod(F.xxhash64("doc_id", F.lit(side)), F.col(side))
    every = lambda side: F.explode(F.sequence(F.lit(0).cast("long"), F.col(side) - 1))
    hosts = rows.select("*", block("hosts").alias("h"), every("guests").alias("g"), F.lit(True).alias("host"), F.expr("whole AND outside").alias("guest"))
    guests = rows.filter("outside AND NOT whole").select(
        "*", every("hosts").alias("h"), block("guests").alias("g"), F.lit(False).alias("host"), F.lit(True).alias("guest"))
    return hosts.select("band", "h", "g", "doc_id", "label", "host", "guest").unionByName(
        guests.select("band", "h", "g", "doc_id", "label", "host", "guest")).select(
        F.xxhash64("band", "h", "g").alias("cell"), "doc_id", "label", "host", "guest")


def joining_links(doc: np.ndarray, label: np.ndarray, host: np.ndarray, guest: np.ndarray,
                  size: np.ndarray, items: np.ndarray, weights: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of a guest and a host at least SIMILARITY alike: as many as join all classes that such pairs join.

    ``items`` are the texts' shingles one after the other, ``size`` of them each; a repeated one is an item for each time.
    """
    owner = np.repeat(np.arange(len(doc)), size)
    total = np.bincount(owner, weights, len(doc))
    _, column, times = np.unique(items, return_inverse=True, return_counts=True)
    common = times[column] > 1
    owner, column, weights = owner[common], column[common], weights[common]
    # What a text has in common with any other one bounds its similarity to all of them.
    able = np.bincount(owner, weights, len(doc)) >= SIMILARITY * total * (1 - 1e-9)
    guests, hosts, label, links = np.flatnonzero(guest & able), np.flatnonzero(host & able), label.copy(), []
    if not len(guests) or not len(hosts):
        return links
    order = np.argsort(column, kind="stable")
    order = order[able[owner[order]]]
    owner, column, weights = owner[order], np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1, weights[order]
    cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + SHINGLES_AT_ONCE, SHINGLES_AT_ONCE)) if len(column) else []
    width = min(SHINGLES_AT_ONCE, int(column[-1]) + 1) if len(column) else 0
    for first in range(0, len(guests), TEXTS_AT_ONCE):
        some = guests[first : first + TEXTS_AT_ONCE]
        shared = np.zeros((len(some), len(hosts)))
        for start, stop in zip(cuts[:-1], cuts[1:]):
            part = np.zeros((len(doc), width))
            at = owner[start:stop], column[start:stop] % SHINGLES_AT_ONCE
            part[at] = 1
            left = part[some]
            part[at] = weights[start:stop]
            shared += left @ part[hosts].T
        alike = shared >= SIMILARITY * np.maximum(total[some, None] + total[hosts] - shared, 1e-9)
        for row, near in zip(some, alike):
            near = hosts[near]
            while len(near := near[label[near] != label[row]]):
                links.append((int(doc[row]), int(doc[near[0]])))
                label[label == label[near[0]]] = label[row]
    return links


def links_between_classes(signed: DataFrame, labels: DataFrame, docs: DataFrame, factors: np.ndarray) -> DataFrame:
    """(a, b): links that join all classes of which two texts share a band and are at least SIMILARITY alike."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []
        for batch in pieces(batches):
            hashes, counts, starts, _, _ = weighted_sets(batch["text"])
            ends = np.concatenate([[0], np.cumsum(counts)])
            time = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
            items = np.repeat(hashes, counts) + time.astype(np.uint64) * np.uint64(BASE)
            weights = np.repeat(factors[(hashes % np.uint64(SLOTS)).astype(np.int64)].astype(float), counts)
            at = ends[starts]
            rows = [batch[name].to_numpy(zero_copy_only=False) for name in ("doc_id", "label", "host", "guest")] + [np.diff(at)]
            ids, links = batch["cell"].to_numpy(), []
            turns = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
            for start, stop in zip(turns[:-1], turns[1:]):
                if held and ids[start] != cell:
                    links += joining_links(*map(np.concatenate, zip(*held)))
                    held = []
                cell = ids[start]
                held.append((*(x[start:stop] for x in rows), items[at[start] : at[stop]], weights[at[start] : at[stop]]))
            yield pairs(links)
        if held:
            yield pairs(joining_links(*map(np.concatenate, zip(*held))))

    def pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f(x) for x in links], pa.int64()) for f in (max, min)], ["a", "b"])

    return (cells(signed, labels).join(docs, "doc_id").select("cell", "doc_id", "label", "host", "guest", "text")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct())


def relabelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, label) rows with each label replaced by its own label, if it has one."""
    further = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
    return rows.join(further, "label", "left").select("node", F.coalesce("further", "label").alias("label"))


def between_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links (a, b) as links between the labels of a and b, without those inside one label."""
    for end in ("a", "b"):
        links = links.join(labels.select(F.col("node").alias(end), "label"), end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    return links.select("a", "b").filter("a != b")


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's links (a, b), replaced by links of each node with the smallest one that they lead to."""
    joined: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := joined.setdefault(node, node)) != node:
            joined[node] = node = joined[above]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = top(a), top(b)
            joined[max(a, b)] = min(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(list(joined), pa.int64()), pa.array([top(node) for node in joined], pa.int64())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that links a-b lead to, for each linked node.

    Each task first simplifies its own links, which is all there is to do for a few. Then
    every node joins the first node around it and after that the one that joined. What is left
    are links between fewer nodes, which are treated in the same way. The order is that of the
    nodes and a random one by turns: the one is fast on stars, the other on long chains.
    """
    simplified = lambda links: saved(links.distinct().mapInArrow(stars, "a long, b long"), "links")
    links, steps = simplified(links.select("a", "b")), []
    while not steps or not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        place = lambda name: F.xxhash64(name, F.lit(len(steps))) if len(steps) % 2 else F.col(name)
        drawn = lambda name: F.struct(place(name).alias("order"), F.col(name).alias("node"))
        near = saved(both.groupBy("node").agg(F.min(drawn("other")).alias("first"))
                     .select("node", F.least(drawn("node"), "first")["node"].alias("label")), "labels")
        steps.append(relabelled(near, near))
        links = simplified(between_labels(links, steps[-1]))
    labels = steps[0]
    for step in steps[1:]:
        labels = relabelled(labels, step)
    labels = saved(labels, "labels")
    return relabelled(labels, labels.groupBy("label").agg(F.min("node").alias("least")).select(F.col("label").alias("node"), F.col("least").alias("label")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every row; class_id is the smallest doc_id of its class."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    factors = rarity(docs)
    signed = saved(signatures(docs, factors), "signatures")
    copies = signed.groupBy("copy_key").agg(F.min("doc_id").alias("first"))
    members = saved(signed.select("doc_id", "copy_key").join(copies, "copy_key").select("doc_id", "first"), "copies")
    distinct = saved(signed.join(members.filter("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")
                     .select("doc_id", "bands", "samples", "size"), "distinct")
    near = components(verified(saved(likely_pairs(distinct), "pairs"), docs, factors))
    rest = components(between_labels(links_between_classes(distinct, near, docs, factors), near))
    classes = relabelled(relabelled(members.select(F.col("doc_id").alias("node"), F.col("first").alias("label")), near), rest)
    return classes.select(F.col("node").alias("doc_id"), F.col("label").alias("class_id"))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates: of each class the one with
    the smallest doc_id stays, once, with all its columns.

    Rows are told apart by doc_id and text together, so different texts that share a
    doc_id, or have none, are documents of their own. A doc_id may be of any type.
    """
    row = row_key(docs)
    classes = near_duplicate_classes(docs.select(row.alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = (docs.select(row.alias("row"), "doc_id").join(classes, "row").groupBy("class_id").agg(first.alias("first"))
            .select(F.col("first.row").alias("kept_row")))
    return docs.join(kept, row == F.col("kept_row"), "left_semi").dropDuplicates(["doc_id", "text"])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
