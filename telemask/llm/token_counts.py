"""How many tokens each whole text has, for budgets and length limits.

Texts are encoded in batches inside Arrow functions that return nothing but
lengths, so no id ever leaves a task. Batches hold about ``BATCH_BYTES`` of text
each, whatever the number of rows: long texts are cut into parts that are encoded
apart and added up. A cut is made only where no token can reach across: at a
single space between two ASCII letters. A text without such a place stays whole.

Null texts count as empty. Counts are those of the tokenizer's own library,
without begin or end tokens, for ``.json`` files (`tokenizers`) and ``.model``
files (`sentencepiece`). Rows keep their order and number; repeated ids all stay.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.llm.tokens import encoder
from telemask.sources.tables import read_table

BATCH_BYTES = 1 << 19
TOKENIZER = "word_bpe_49k.json"
LIMIT = 2048

SAFE_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def parts_of(text: str, keep_space: bool = True, most: int = BATCH_BYTES) -> Iterator[str]:
    """The text in parts of about ``most`` characters; the space at a cut begins the next part or goes."""
    start = 0
    while len(text) - start > most and (cut := SAFE_CUT.search(text, start + most)):
        yield text[start : cut.start()]
        start = cut.start() if keep_space else cut.end()
    yield text[start:]


@functools.lru_cache(maxsize=2)
def length_function(path: str) -> Callable[[list[str]], np.ndarray]:
    """This process's function from texts to their numbers of tokens."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: np.array([len(x) for x in pieces.encode(texts, num_threads=1)], np.int64)
    return encoder(path).lengths


def count_tokens(texts: pa.Array, path: str) -> np.ndarray:
    """Each text's number of tokens."""
    lengths, counts = length_function(path), np.zeros(len(texts), np.int64)
    keep_space = not path.endswith(".model")  # sentencepiece puts a space before every part itself
    batch, rows, size = [], [], 0

    def add() -> None:
        np.add.at(counts, rows, lengths(batch))

    for row, text in enumerate(texts):
        for part in parts_of(text.as_py() or "", keep_space):
            batch.append(part)
            rows.append(row)
            size += len(part)
            if size >= BATCH_BYTES:
                add()
                batch, rows, size = [], [], 0
    if batch:
        add()
    return counts


def token_count(text: Column, path: str) -> Column:
    """The number of tokens that the tokenizer file at ``path`` makes of a text column."""
    count = F.arrow_udf(lambda texts: pa.array(count_tokens(texts, path)), "long")
    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``LIMIT`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
