"""Remove passages that an earlier document already has, byte by byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller doc_id. Every string of that length is decided, and
each exactly; strings never cross documents.

1. The window's anchor is the ``ANCHOR`` bytes in it with the least hash.
   Neighbouring windows mostly share one, and equal windows always do.
2. Anchors that only one document has settle their windows at once. For the
   others, the text around the anchor is sent to the anchor's task.
3. There, all texts around one anchor are put in suffix order, so equal windows
   are neighbours and the smallest doc_id that has each of them is known.
4. The answers go back to the documents, whose covered bytes are cut.

An anchor in a very common passage may have other text around it in every document.
Above ``MOST_TEXTS``, each window around it is its own anchor, as a whole: these are
dealt by their own hashes, so no task gets all the texts around one anchor.

The suffix order comes from linear grouping. Suffixes with the same longest
Lyndon prefix form a group; previous-smaller pointers give these prefixes in one
pass, and the groups' order is that of the prefixes. Within a group, suffixes are
ordered as what follows their prefix; that is a smaller suffix, so it has its
place already when the order is emitted from the smallest on. Nothing is renamed
and sorted again.

Documents are handled in groups of bounded size. Between tasks travel
each group's distinct anchors, and its distinct texts around shared ones: copies
within a group count once, whatever their number.

Null texts count as empty. Rows that repeat a doc_id are cut alike and never
because of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.llm.packing import by_bucket, column, in_groups, joined, long, packed_table, short, unpacked
from telemask.llm.text import BASE, mix, powers, prefix_hashes, slice_hashes, stretches, utf8
from telemask.sources.tables import read_table

LENGTH = 50
ANCHOR = 24
#: Bytes of an anchor's hash that are compared between groups; a chance match only means a closer look.
KEY_BYTES = 5
#: About how many texts around one anchor are compared in one task.
MOST_TEXTS = 1 << 12
SPAN = LENGTH - ANCHOR + 1  # places for an anchor in a window; also a window's symbols with the anchor as one


def context_hashes(prefix: np.ndarray, first: np.ndarray, left_end: np.ndarray, right: np.ndarray, last: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Hashes of the texts around anchors: what is left of them, the anchor, and what is right of them."""
    return mix(mix(slice_hashes(prefix, first, left_end) + anchors) * np.uint64(BASE) + slice_hashes(prefix, right, last))


def runs_of(texts: pa.Array) -> list[np.ndarray]:
    """First and last window of each run of neighbouring windows that share an anchor,
    the anchor's place and hash, and the hash of all the text that the run covers."""
    data, rows = utf8(texts)
    n, long_rows = len(data), np.diff(rows) >= LENGTH
    if not long_rows.any():
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    prefix = prefix_hashes(data)
    grams = mix((prefix[ANCHOR:] - prefix[:-ANCHOR]) * powers(pow(BASE, -1, 1 << 64), n + 1)[: n + 1 - ANCHOR])
    least, have = grams, 1
    while have < SPAN:
        step = min(have, SPAN - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    whole = np.zeros(n + 1, np.int8)
    whole[rows[:-1][long_rows]] += 1
    whole[rows[1:][long_rows] - LENGTH + 1] -= 1
    at = np.flatnonzero(np.cumsum(whole, dtype=np.int8)[: len(least)])
    value = least[at]
    new = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (at[1:] != at[:-1] + 1)]))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    done = []
    while len(first):  # again only for windows beyond a first of several equal anchors
        place, left = first.copy(), np.flatnonzero(grams[first] != least[first])
        while len(left):
            place[left] += 1
            left = left[grams[place[left]] != least[first[left]]]
        done.append((first, np.minimum(last, place), place))
        more = last > place
        first, last = place[more] + 1, last[more]
    first, last, place = (np.concatenate(x) for x in zip(*done))
    anchors = least[first]
    return [first, last, place, anchors, context_hashes(prefix, first, place, place + ANCHOR, last + LENGTH, anchors)]


class Runs:
    """The runs of all texts of a group."""

    def __init__(self, texts: pa.Array):
        self.data, self.rows = utf8(texts)
        found = [(self.rows[a], runs_of(texts[a:b])) for a, b in stretches(texts)]
        self.first, self.last, self.place = (np.concatenate([at + own[k] for at, own in found]) for k in range(3))
        self.anchors, self.contexts = (np.concatenate([own[k] for _, own in found]) for k in (3, 4))
        self.width = np.full(len(self.first), ANCHOR)

    def split(self, anchors: np.ndarray) -> None:
        """Replace each run around one of ``anchors`` by its windows, each of them its own anchor."""
        some = np.isin(self.anchors, anchors)
        if not some.any():
            return
        counts = (self.last - self.first + 1)[some]
        at = np.repeat(self.first[some] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        prefix = prefix_hashes(self.data)
        windows = slice_hashes(prefix, at, at + LENGTH)
        new = (at, at, at, np.full(len(at), LENGTH), windows, context_hashes(prefix, at, at, at, at, windows))
        self.first, self.last, self.place, self.width, self.anchors, self.contexts = (
            np.concatenate([old[~some], own]) for old, own in zip((self.first, self.last, self.place, self.width, self.anchors, self.contexts), new))

    def distinct(self, parts: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
        """The distinct anchors task by task, with twice the binary logarithm of their
        number of runs (rounded down), plus one if several documents have them."""
        order = np.argsort(self.anchors)
        keys, ids = self.anchors[order], self.owners()[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        several = np.maximum.reduceat(ids, first) != np.minimum.reduceat(ids, first) if len(first) else np.zeros(0, bool)
        sizes = 2 * np.log2(np.diff(np.append(first, len(keys)))).astype(np.uint8) + several.astype(np.uint8)
        order, buckets = by_bucket(keys[first], parts)
        return keys[first][order], sizes[order], buckets

    def owners(self) -> np.ndarray:
        return np.searchsorted(self.rows, self.first, "right") - 1


def suffix_order(texts: list[str]) -> list[tuple[int, int]]:
    """(text, start) of all suffixes of all texts in lexicographic order, by linear grouping."""
    groups: dict[str, int] = {}
    prefix_of, follower, at = [], [], 0  # of each suffix: its group's key, and the suffix after its Lyndon prefix
    starts = []
    for text in texts:
        starts.append(at)
        keys, after, stack, end = [""] * len(text), [-1] * len(text), [], len(text)
        for i in range(end - 1, -1, -1):
            word = text[i]
            while stack and word < keys[stack[-1]]:  # the next suffix is larger: its prefix extends this one
                word += keys[stack.pop()]
            keys[i] = word
            if stack:
                after[i] = at + stack[-1]
            stack.append(i)
        prefix_of += keys
        follower += after
        at += end
    for key in prefix_of:
        groups[key] = groups.get(key, 0) + 1
    free, place = {}, 0
    for key in sorted(groups):
        free[key] = place
        place += groups[key]
    waiting: list[list[int] | None] = [None] * at
    out = [-1] * at
    for i, after in enumerate(follower):
        if after < 0:  # only the text's end follows, the smallest of all
            key = prefix_of[i]
            out[free[key]] = i
            free[key] += 1
        elif waiting[after] is None:
            waiting[after] = [i]
        else:
            waiting[after].append(i)
    for r in range(at):
        for i in waiting[out[r]] or ():
            key = prefix_of[i]
            out[free[key]] = i
            free[key] += 1
    text_of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return list(zip(text_of[out].tolist(), (np.array(out) - np.array(starts)[text_of[out]]).tolist())) if at else []


def first_documents(texts: list[str], windows: list[int], docs: list[int]) -> list[list[int]]:
    """For each window of each text, the smallest document that has it.

    ``texts`` are distinct and lie around the same anchor, which is one symbol;
    text i has windows from 0 to ``windows[i]`` and first occurs in ``docs[i]``.
    """
    found = [[doc] * (n + 1) for n, doc in zip(windows, docs)]
    if len(texts) < 2:
        return found
    same, window, least = [], None, 0
    for i, start in [*suffix_order(texts), (-1, 0)]:
        if i >= 0 and start > windows[i]:
            continue
        own = texts[i][start : start + SPAN] if i >= 0 else None
        if own != window:
            for j, at in same if len(same) > 1 else ():
                found[j][at] = least
            same, window, least = [], own, docs[i]
        same.append((i, start))
        least = min(least, docs[i])
    return found


def cut_repeats(docs: DataFrame, most_texts: int = MOST_TEXTS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the bytes it had, the removed byte
    spans (start, end; maximal) and the remaining bytes."""
    grouped, n = in_groups(docs)

    def anchors(table: pa.Table) -> pa.Table:
        """Each group's distinct anchors; `shared` tells how often it has them, see ``Runs.distinct``."""
        keys, shared, buckets = Runs(unpacked(table)[1]).distinct(n)
        return packed_table([(bucket, table["part"][0].as_py(), short(keys[a:b] >> np.uint64(24), KEY_BYTES), shared[a:b].tobytes())
                             for bucket, a, b in buckets], anchor_rows)

    def share(table: pa.Table) -> pa.Table:
        """Which of a group's anchors several documents have (1), and which have too many texts (2), in the order asked."""
        keys, sizes = long(table["anchors"], KEY_BYTES), joined(table["shared"], np.uint8)
        order = np.argsort(keys)
        new = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[: len(keys)])
        groups = np.diff(np.append(new, len(keys)))
        several = (groups > 1) | (np.maximum.reduceat(sizes[order] & 1, new) > 0)
        many = np.add.reduceat(np.int64(1) << (sizes[order] >> 1).astype(np.int64), new) > most_texts
        shared = np.zeros(len(keys), np.uint8)
        shared[order] = np.repeat(several * (1 + many), groups)
        ends = np.cumsum([len(s) for s in table["shared"].to_pylist()])
        return packed_table([(part, table["bucket"][0].as_py(), shared[a:b].tobytes())
                             for part, a, b in zip(table["part"].to_pylist(), np.append(0, ends[:-1]).tolist(), ends.tolist())], shared_rows)

    def surroundings(table: pa.Table, shared: pa.Table) -> pa.Table:
        """Each distinct text around a shared anchor, with the first document that has it."""
        if not table.num_rows:
            return packed_table([], context_rows)
        ids, texts = unpacked(table)
        runs = Runs(texts)
        found, state = runs.distinct(n)[0], joined(shared.sort_by("bucket")["shared"], np.uint8)
        keys, split = np.sort(found[state > 0]), found[state > 1]
        if not len(keys):
            return packed_table([], context_rows)
        runs.split(split)
        some = np.flatnonzero((runs.width == LENGTH) | (keys[np.searchsorted(keys, runs.anchors).clip(max=len(keys) - 1)] == runs.anchors))
        order = np.argsort(runs.contexts[some])
        contexts = runs.contexts[some][order]
        new = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
        ids = np.minimum.reduceat(ids.to_numpy()[runs.owners()[some][order]], new)
        some = some[order][new]
        order, buckets = by_bucket(runs.anchors[some], n)
        some, ids, data, out = some[order], ids[order], runs.data.tobytes(), []
        first, place, end, width = runs.first[some], runs.place[some], runs.last[some] + LENGTH, runs.width[some]
        shape = np.stack([place - first, end - first - LENGTH, end - first - width]).astype(np.uint8)
        text = [data[a:p] + data[q:b] for a, p, q, b in zip(first.tolist(), place.tolist(), (place + width).tolist(), end.tolist())]
        return packed_table([(bucket, table["part"][0].as_py(), runs.anchors[some[a:b]].tobytes(), ids[a:b].tobytes(), shape[:, a:b].tobytes(), b"".join(text[a:b]),
                              b"" if i else split.tobytes()) for i, (bucket, a, b) in enumerate(buckets)], context_rows)

    def answer(table: pa.Table) -> pa.Table:
        """For each text around an anchor, the first document of each stretch of its windows."""
        anchor, ids = joined(table["anchors"], np.uint64), joined(table["docs"], np.int64)
        shape = np.concatenate([np.frombuffer(s, np.uint8).reshape(3, -1) for s in table["shapes"].to_pylist()], axis=1).astype(np.int64)
        data = b"".join(table["texts"].to_pylist())
        ends = np.cumsum(shape[2])
        starts = ends - shape[2]
        context = context_hashes(prefix_hashes(np.frombuffer(data, np.uint8)), starts, starts + shape[0], starts + shape[0], ends, anchor)
        order = np.argsort(context)
        new = np.flatnonzero(np.concatenate([[True], context[order][1:] != context[order][:-1]]))
        number = np.zeros(len(order), np.int64)  # of each text among the distinct ones
        number[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
        earliest, distinct = np.minimum.reduceat(ids[order], new), order[new]
        by_anchor = np.argsort(anchor[distinct], kind="stable")
        grouped_anchors = anchor[distinct][by_anchor]
        begins = np.flatnonzero(np.concatenate([[True], grouped_anchors[1:] != grouped_anchors[:-1]]))
        sizes = np.diff(np.append(begins, len(distinct)))
        alone = by_anchor[begins[sizes == 1]]
        which, until, first = [alone], [shape[1][distinct[alone]]], [earliest[alone]]
        text, stretches = data.decode("latin-1"), []  # of texts that share their anchor: text, last window, first document
        for a, size in zip(begins[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            members = by_anchor[a : a + size]
            own = distinct[members]
            texts = [text[s : s + m] + "Ā" + text[s + m : e] for s, m, e in zip(starts[own].tolist(), shape[0][own].tolist(), ends[own].tolist())]
            for i, found in zip(members.tolist(), first_documents(texts, shape[1][own].tolist(), earliest[members].tolist())):
                stretches += [(i, k, doc) for k, doc in enumerate(found) if k == len(found) - 1 or found[k + 1] != doc]
        if stretches:
            for part, own in zip((which, until, first), np.array(stretches, np.int64).T):
                part.append(own)
        which, until, first = (np.concatenate(x) for x in (which, until, first))
        order = np.argsort(which, kind="stable")
        which, until, first = which[order], until[order].astype(np.uint8), first[order]
        sent = np.repeat(np.arange(table.num_rows), [len(c) // 8 for c in table["anchors"].to_pylist()])
        left, times = np.searchsorted(which, number), np.bincount(which, minlength=len(distinct))[number]
        pick = np.repeat(left, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        cuts = np.searchsorted(np.repeat(sent, times), np.arange(table.num_rows + 1))
        keys = np.repeat(context, times)
        pack = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
        return pa.Table.from_arrays([column(table, "part"), pack(keys), pack(until[pick]), pack(first[pick]), column(table, "split")],
                                    names=["part", "contexts", "until", "docs", "split"])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, texts = unpacked(table)
        runs, ids = Runs(texts), doc_ids.to_numpy()
        runs.split(joined(answers["split"], np.uint64))
        keys, until, first = joined(answers["contexts"], np.uint64), joined(answers["until"], np.uint8).astype(np.int64), joined(answers["docs"], np.int64)
        order = np.lexsort((until, keys))
        keys, until, first = keys[order], until[order], first[order]
        left = np.searchsorted(keys, runs.contexts)
        times = np.searchsorted(keys, runs.contexts, "right") - left
        run = np.repeat(np.arange(len(times)), times)
        pick = np.repeat(left, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        start = np.where(pick == left[run], 0, until[pick - 1] + 1)
        hit = first[pick] < ids[runs.owners()[run]]
        edge = np.zeros(len(runs.data) + 1, np.int32)
        np.add.at(edge, runs.first[run[hit]] + start[hit], 1)
        np.add.at(edge, runs.first[run[hit]] + until[pick[hit]] + LENGTH, -1)
        gone = np.cumsum(edge)[:-1] > 0
        spans, kept = [], []
        for a, b in zip(runs.rows[:-1].tolist(), runs.rows[1:].tolist()):
            own = gone[a:b]
            turns = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            spans.append([{"start": s, "end": e} for s, e in turns.reshape(-1, 2).tolist()])
            kept.append(runs.data[a:b][~own].tobytes())
        return pa.Table.from_arrays([doc_ids, pa.array(np.diff(runs.rows)), pa.array(spans, span_type), pa.array(kept, pa.binary())],
                                    names=["doc_id", "n_bytes", "removed", "kept"])

    place = [("bucket", pa.int32()), ("part", pa.int64())]
    anchor_rows = pa.schema([*place, *((c, pa.binary()) for c in ("anchors", "shared"))])
    context_rows = pa.schema([*place, *((c, pa.binary()) for c in ("anchors", "docs", "shapes", "texts", "split"))])
    shared_rows = pa.schema([("part", pa.int64()), ("bucket", pa.int32()), ("shared", pa.binary())])
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    shared = (grouped.groupBy("part").applyInArrow(anchors, "bucket int, part long, anchors binary, shared binary")
              .groupBy("bucket").applyInArrow(share, "part long, bucket int, shared binary"))
    around = grouped.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        surroundings, "bucket int, part long, anchors binary, docs binary, shapes binary, texts binary, split binary")
    answers = around.groupBy("bucket").applyInArrow(answer, "part long, contexts binary, until binary, docs binary, split binary")
    return grouped.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already have, and the hash of the rest."""
    return cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
