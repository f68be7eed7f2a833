"""Token counts against the tokenizer libraries, encoding every text in one call."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemask.llm import token_counts, tokens
from tests.llm.test_corpus_operators import documents, text


def library_counts(path, texts):
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        library = SentencePieceProcessor(model_file=path)
        return [len(library.encode(t or "")) for t in texts]
    library = Tokenizer.from_file(path)
    return [len(library.encode(t or "", add_special_tokens=False)) for t in texts]


ODD = [None, "", " ", "don't stop", "a <|endoftext|> b", "1234 5.6", "é ñ ß  \t\n x", "é á b", "漢字 and 字", " leading", "trailing ", "</w> & <b>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, monkeypatch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*ODD, text(1, 900), "it's " * 200 + text(2, 300), "x" * 3000, "a b" * 400 + " ć d" * 200, text(1, 900)]
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 500)
    monkeypatch.setattr(token_counts.parts_of, "__defaults__", (True, 500))
    assert token_counts.count_tokens(pa.array(texts), path).tolist() == library_counts(path, texts)


def test_long_texts_are_cut_without_loss():
    whole = text(3, 2000) + " 5 6 7  é è " + text(4, 500)
    parts = list(token_counts.parts_of(whole, most=1000))
    assert len(parts) > 10 and "".join(parts) == whole
    assert " ".join(token_counts.parts_of(whole, False, 1000)) == whole
    assert list(token_counts.parts_of("x" * 5000, most=1000)) == ["x" * 5000]


def test_counts_keep_other_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, ["a b", None, text(5, 50)]).withColumn("n_tokens", F.lit("other"))
    found = docs.select("*", token_counts.token_count(F.col("text"), path).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in found] == library_counts(path, ["a b", None, text(5, 50)]) and found[0].n_tokens == "other"
    assert docs.limit(0).select(token_counts.token_count(F.col("text"), path)).count() == 0


def test_a_text_with_more_words_than_the_table_holds(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokens.Encoder(path)
    encoder.known = tokens.WordTable(64)
    many = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(3000))
    ids, counts = encoder([many, "again " + many])
    library = Tokenizer.from_file(path)
    assert ids.tolist() == library.encode(many).ids + library.encode("again " + many).ids
    assert encoder.lengths([many]).tolist() == [counts[0]] and encoder.known.count >= 3000
