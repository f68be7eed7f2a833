"""Token ids of a corpus in compressed, independently decodable blocks.

Ids are written with one canonical Huffman code, made from the counts over the
whole corpus and limited to ``LONGEST`` bits (more only if the vocabulary needs
it). A block holds whole documents, in ascending doc_id order
unless another one is given:

    part, block   place in the order of the corpus
    doc_ids       the block's documents; counts: ids of each document
    before, n     ids in earlier blocks of the part, and in this one
    bits          the codes, end to end
    checkpoints   the bit at which every STEP-th id begins

A checkpoint lets a reader start inside a block, and lets all stretches of a
block be decoded side by side with one table look-up per id. The code itself
is stored beside the blocks as one code length per id. Both are Parquet tables,
so any store that Spark reaches can hold them.

Null texts count as empty; every document ends with ``END_ID``. Rows that repeat
a doc_id are all stored; where the order has them in one place, by their ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from telemask.llm.storage import saved
from telemask.llm.text import pieces
from telemask.llm.tokens import encoder
from telemask.session import scratch_path
from telemask.sources.tables import read_table

END_ID = 2
LONGEST = 16
STEP = 128
TOKENIZER = "word_bpe_49k.json"


def document_ids(texts: pa.Array, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids, each document's followed by END_ID, and the documents' counts."""
    ids, counts = encoder(tokenizer)(texts.to_pylist())
    return np.insert(ids, np.cumsum(counts), END_ID), counts + 1


def binary_parts(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Slices of an array, one binary value each."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer((edges * data.itemsize).astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, place, ids): every text's ids as 32-bit integers, or 16-bit ones if the vocabulary allows it."""
    kind = id_kind(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids, counts = document_ids(batch["text"], tokenizer)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["place"], binary_parts(ids.astype(kind), np.append(0, np.cumsum(counts)))], ["doc_id", "place", "ids"])

    schema = T.StructType([docs.schema["doc_id"], docs.schema["place"], T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "place", "text").mapInArrow(encode, schema)


def id_kind(tokenizer: str) -> str:
    return "<u2" if encoder(tokenizer).library.get_vocab_size() <= 1 << 16 else "<u4"


def count_ids(documents: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(END_ID + 1, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind), minlength=len(total))
            own[: len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "n"])

    rows = documents.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, np.int64)
    out[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return out


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code (0: never used): the best code of at most ``longest`` bits.

    Package-merge: level by level, the symbols and the pairs of the level below
    are sorted by weight; going back, every symbol gets a bit for each level at
    which it is among the cheapest.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(np.ceil(np.log2(len(used)))))
    used = used[np.argsort(counts[used], kind="stable")]
    own, levels, pairs = counts[used], [], np.zeros(0, np.int64)
    for _ in range(longest):
        both = np.concatenate([own, pairs])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(own))
        both = both[order]
        pairs = both[: len(both) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        symbols = int(single[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, symbol), as integers."""
    codes, code, before = np.zeros(len(lengths), np.uint64), 0, 0
    for symbol in np.lexsort([np.arange(len(lengths)), lengths]).tolist():
        if size := int(lengths[symbol]):
            code = (code + 1) << (size - before) if before else 0
            codes[symbol], before = code, size
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as bytes, first bit highest, and the bit at which each STEP-th begins."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    total = int(size.sum())
    word, offset = at >> 5, (at & 31).astype(np.uint64)
    placed = codes[ids] << (np.uint64(64) - offset - size.astype(np.uint64))
    begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(ids) else np.zeros(0, np.int64)
    out = np.zeros(total // 32 + 3, np.uint64)
    if len(ids):
        out[word[begins]] += np.add.reduceat(placed >> np.uint64(32), begins)
        out[word[begins] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), begins)
    return out.astype(">u4").tobytes()[: -(-total // 8)], at[::STEP]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbol and code length for every possible next ``bits`` bits."""
    bits = max(1, int(lengths.max(initial=1)))
    used = np.flatnonzero(lengths)
    used = used[np.lexsort([used, lengths[used]])]
    times = 1 << (bits - lengths[used].astype(np.int64))
    symbols = np.zeros(1 << bits, np.uint32)
    symbols[: times.sum()] = np.repeat(used, times)
    return symbols, lengths[symbols].astype(np.int64), bits


def unpack(data: bytes, checkpoints: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The n ids of a block, all stretches between checkpoints at once."""
    symbols, sizes, bits = table
    b = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint64)
    window = (b[:-4] << np.uint64(32)) | (b[1:-3] << np.uint64(24)) | (b[2:-2] << np.uint64(16)) | (b[3:-1] << np.uint64(8)) | b[4:]
    out, at = np.zeros((STEP, len(checkpoints)), np.uint32), checkpoints.astype(np.int64)
    for i in range(STEP):
        at = np.minimum(at, 8 * len(data))  # the last stretch may be short
        next_bits = (window[at >> 3] >> (40 - bits - (at & 7)).astype(np.uint64)) & np.uint64((1 << bits) - 1)
        out[i] = symbols[next_bits.astype(np.int64)]
        at = at + sizes[next_bits.astype(np.int64)]
    return out.T.ravel()[:n]


def stored_order() -> Column:
    """The place of each row in the files its table is read from."""
    name = F.col("_metadata.file_name")
    return F.struct(F.length(name).alias("digits"), name.alias("file"), F.col("_metadata.row_index").alias("row"))


def write_token_files(docs: DataFrame, tokenizer: str, path: str, order: Column | None = None) -> None:
    """Write ``path/code`` and ``path/blocks`` for all of ``docs`` (doc_id, text), by ``order`` or else by doc_id."""
    spark, kind = docs.sparkSession, id_kind(tokenizer)
    # Texts are encoded once; what follows reads, counts and sorts only their ids.
    documents = saved(encoded(docs.select("doc_id", "text", (F.col("doc_id") if order is None else order).alias("place")), tokenizer), "ids")
    lengths = code_lengths(count_ids(documents, kind))
    codes = canonical_codes(lengths)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{path}/code")
    id_type = docs.schema["doc_id"].dataType

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for block, batch in enumerate(pieces(batches, "ids")):
            documents = batch["ids"].to_pylist()
            ids, counts = np.frombuffer(b"".join(documents), kind), np.array([len(d) for d in documents]) // np.dtype(kind).itemsize
            bits, checkpoints = pack(ids, codes, lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()),
                 pa.array([batch["doc_id"].to_pylist()], pa.list_(to_arrow_type(id_type))), pa.array([counts]),
                 pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()), pa.array([bits], pa.binary()), pa.array([checkpoints])],
                ["part", "block", "doc_ids", "counts", "before", "n", "bits", "checkpoints"])
            before += len(ids)

    (documents.repartitionByRange("place").sortWithinPartitions("place", "ids").select("doc_id", "ids")
     .mapInArrow(write, f"part int, block int, doc_ids array<{id_type.simpleString()}>, counts array<long>, before long, n long, bits binary, checkpoints array<long>")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_blocks(spark: SparkSession, path: str, name: str, kind: str, use: Callable[[np.ndarray, np.ndarray], pa.Array]) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and what ``use`` makes of
    a block's ids and of where its documents begin (and the last ends)."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = sorted(blocks.groupBy("part").agg(F.max(F.col("before") + F.col("n"))).collect())  # a number for each file
    part_starts = dict(zip((p for p, _ in parts), np.cumsum([0, *(n for _, n in parts)]).tolist()))
    id_type = blocks.schema["doc_ids"].dataType.elementType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                counts = batch["counts"][i].values.to_numpy()
                ids = unpack(batch["bits"][i].as_py(), batch["checkpoints"][i].values.to_numpy(), batch["n"][i].as_py(), table)
                edges, start = np.append(0, np.cumsum(counts)), part_starts[batch["part"][i].as_py()] + batch["before"][i].as_py()
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][i].values, pa.array(start + edges[:-1]), pa.array(counts), use(ids, edges)],
                                                 ["doc_id", "start", "n_tokens", name])

    return blocks.mapInArrow(decode, f"doc_id {id_type.simpleString()}, start long, n_tokens long, {name} {kind}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every stored document."""
    return read_blocks(spark, path, "ids", "array<int>",
                       lambda ids, edges: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.astype(np.int32))))


def token_checksums(docs: DataFrame, tokenizer: str | None = None, path: str | None = None, order: Column | None = None) -> DataFrame:
    """Write ``docs`` as token files (to a new folder in the shared one unless
    ``path`` is given), read them back and return each document's place and checksum."""
    path = path or scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path, order)

    def checksums(ids: np.ndarray, edges: np.ndarray) -> pa.Array:
        data = ids.astype("<u4")
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.int64())

    return read_blocks(docs.sparkSession, path, "ids_crc32", "long", checksums)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus's token files and its ids' checksum."""
    return token_checksums(read_table(spark, folder, "documents"))
