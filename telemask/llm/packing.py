"""Documents in groups of bounded size, and relations between groups in packed rows.

Operators that must compare every small piece of a corpus with all others would
shuffle billions of rows. Here a group of documents sends one row to each task,
with all pieces that belong there (by hash) as binary columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemask.llm.text import pieces

GROUP_BYTES = 3 << 20
GROUP_DOCS = 1 << 14
ZSTD = pa.Codec("zstd")


def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each group of documents, compressed; groups are numbered by task."""
    place, rows, size = TaskContext.get().partitionId() << 24, [], 0

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for r in rows:
                out.write_batch(r)
        return pa.RecordBatch.from_arrays([pa.array([place]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["part", "documents"])

    for batch in pieces(batches):
        rows.append(batch)
        size += len(batch) * GROUP_BYTES // GROUP_DOCS + (pc.sum(pc.binary_length(batch["text"])).as_py() or 0)
        if size >= GROUP_BYTES:
            yield packed()
            place, rows, size = place + 1, [], 0
    if rows:
        yield packed()


def in_groups(docs: DataFrame) -> tuple[DataFrame, int]:
    """(part, documents): doc_id and text of about GROUP_BYTES of text, or of GROUP_DOCS short
    documents, in each row; and among how many tasks relations between groups are dealt."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    return docs.mapInArrow(pack_documents, "part long, documents binary"), 1 + max((size or 0) // GROUP_BYTES, rows // GROUP_DOCS)


def unpacked(table: pa.Table) -> tuple[pa.Array, pa.Array]:
    """The doc_ids and texts of a group."""
    docs = pa.concat_tables([pa.ipc.open_stream(d).read_all() for d in table["documents"].to_pylist()])
    return column(docs, "doc_id"), column(docs, "text")


def column(table: pa.Table, name: str) -> pa.Array:
    """A table's column in one piece."""
    whole = table[name].combine_chunks()
    return whole if isinstance(whole, pa.Array) else pa.concat_arrays(whole.chunks) if whole.num_chunks else pa.array([], table[name].type)


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts the hashes of each task together, and where each task's are: (task, first, end)."""
    bucket = (hashes % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    begins, ends = np.append(0, edges), np.append(edges, len(order))
    return order, list(zip(bucket[order[begins]].tolist(), begins.tolist(), ends.tolist())) if len(order) else []


def short(keys: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of 64-bit keys."""
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def long(packed: pa.ChunkedArray, size: int) -> np.ndarray:
    """Keys written by ``short``."""
    few = joined(packed, np.uint8).reshape(-1, size)
    keys = np.zeros((len(few), 8), np.uint8)
    keys[:, :size] = few
    return keys.view(np.uint64).ravel()


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers that are mostly small or alike, compressed; see ``restored``."""
    return len(numbers.tobytes()).to_bytes(8, "little") + ZSTD.compress(numbers.tobytes(), asbytes=True)


def restored(packed: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(ZSTD.decompress(x[8:], int.from_bytes(x[:8], "little"), asbytes=True), kind) for x in packed.to_pylist()]


def joined(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    """A binary column's numbers, end to end."""
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def packed_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)], schema=schema)
