"""Personal data in texts: fixed rules, and a skip-chain random field for the rest.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers. What
they miss (two numbers run together, a number quoted again without its prefix)
is labelled by a conditional random field over a document's tokens that hold a
digit or an @; all other tokens are no personal data, so they cut the chain and
need no label. Neighbouring tokens share potentials, and so do distant ones that
repeat each other or end in the same digits: loopy message passing spreads the
label of one mention to the others. Repeats are linked each to the next, so a
document's links grow with its tokens, not with their pairs.

The field is trained piece by piece on what the rules find in a bounded sample
of ``SAMPLE_TOKENS`` tokens. Its spans are added only outside those of the rules,
which always stay. Null texts count as empty; rows are judged one by one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.llm.text import mix, pieces, utf8
from telemask.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
SAMPLE_TOKENS = 50_000
SURE = 0.9

#: Of the first 128 characters, those allowed before an @.
LOCAL_CHARACTERS = [bool(re.fullmatch(r"[A-Za-z0-9._%+-]", chr(i))) for i in range(128)] + [False]
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[+(]?[0-9A-Za-z](?:[0-9A-Za-z._%+@()-]*[0-9A-Za-z])?")
MARKED = np.zeros(256, bool)
MARKED[[ord("@"), *range(ord("0"), ord("9") + 1)]] = True

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(int(d) for d in digits[::-2])) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest run of permitted characters before it and a domain after it."""
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > end and LOCAL_CHARACTERS[min(ord(text[start - 1]), 128)]:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        at += 1
        if domain:
            end = at = domain.end()
            yield start, end


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by start and then kind."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def describe(token: str) -> list[float]:
    """Features of one token."""
    digits, parts = digits_of(token), token.split(".")
    size = [0.0] * 21
    size[min(len(digits), 20)] = 1.0
    return [1.0, *size, "@" in token, token[0] == "+", token[0] == "(", "-" in token, token.isdigit(), any(c.isalpha() for c in token),
            len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts), 14 <= len(digits) <= 19 and luhn(digits)]


N_FEATURES = len(describe("0"))


class Field:
    """The tokens of many documents as one graph: features, known labels and links."""

    def __init__(self, texts: list[str], spans: list[list[Span]]):
        self.doc, self.span, self.labels, features = [], [], [], []
        self.chain: list[tuple[int, int]] = []
        self.skip: list[tuple[int, int]] = []
        for d, (text, known) in enumerate(zip(texts, spans)):
            last: dict[str, int] = {}
            end, k = None, 0
            for m in TOKEN.finditer(text):
                token, i = m[0], len(self.doc)
                if "@" not in token and not any(c.isdigit() for c in token):
                    end = None
                    continue
                while k < len(known) and known[k][2] <= m.start():
                    k += 1
                inside = [kind for a, kind, b in known[k : k + len(KINDS)] if a < m.end() and b > m.start()]
                self.doc.append(d)
                self.span.append(m.span())
                self.labels.append(inside[0] if inside else OTHER)
                features.append(describe(token))
                if end is not None:
                    self.chain.append((i - 1, i))
                end = m.end()
                digits = digits_of(token)
                keys = [token.lower()] if "@" in token else [digits, digits[-7:] + "$"] if len(digits) > 6 else []
                for other in {last[key] for key in keys if key in last}:
                    self.skip.append((other, i))
                last.update(dict.fromkeys(keys, i))
        self.features = np.array(features, np.float32).reshape(len(self.doc), N_FEATURES)


class Model:
    """Token weights, and how much more often than by chance two labels are linked."""

    def __init__(self, weights: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.weights, self.chain, self.skip = weights, chain, skip

    def label(self, field: Field, rounds: int = 12) -> np.ndarray:
        """Each token's chance of each label, by loopy belief propagation."""
        local = field.features @ self.weights + 8.0 * (np.eye(OTHER + 1)[field.labels] * (np.array(field.labels) < OTHER)[:, None])
        links = np.array([*field.chain, *field.skip], np.int64).reshape(-1, 2)
        force = np.concatenate([np.repeat(self.chain[None], len(field.chain), 0), np.repeat(self.skip[None], len(field.skip), 0)])
        source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
        force = np.concatenate([force, force.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        said = np.zeros((len(source), OTHER + 1))
        for _ in range(rounds if len(links) else 0):
            belief = local.copy()
            np.add.at(belief, target, said)
            heard = (belief[source] - said[back])[:, :, None] + force
            new = np.logaddexp.reduce(heard, axis=1)
            said = 0.5 * said + 0.5 * (new - np.logaddexp.reduce(new, axis=1, keepdims=True))
        belief = local.copy()
        np.add.at(belief, target, said)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def marked_rows(texts: pa.Array) -> np.ndarray:
    """The rows with a digit or an @; no others can hold personal data."""
    data, rows = utf8(texts)
    before = np.concatenate([[0], np.cumsum(MARKED[data])])
    return np.flatnonzero(before[rows[1:]] > before[rows[:-1]])


def affinity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """log of how much more often labels a and b are linked than by chance."""
    seen = np.ones((OTHER + 1, OTHER + 1)) * 0.5
    np.add.at(seen, (a, b), 1)
    return np.log(seen * seen.sum() / np.outer(seen.sum(1), seen.sum(0)))


def train(docs: DataFrame, sample_tokens: int = SAMPLE_TOKENS) -> Model:
    """Learn from what the rules find in ``docs`` (text), using at most ``sample_tokens`` tokens."""
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch["text"].take(pa.array(marked_rows(batch["text"]))).to_pylist()
            field = Field(texts, [rule_spans(t) for t in texts])
            if not field.doc:
                continue
            near = np.full((2, len(field.doc)), -1)
            for side, links in enumerate((field.chain, field.skip)):
                for a, b in links:
                    near[side, b] = field.labels[a]
            starts = np.array([a for a, _ in field.span], np.uint64)
            order = mix(mix(starts + np.uint64(1)) + np.array([hash_of(texts[d]) for d in field.doc], np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(order.astype(np.int64)), pa.array(field.labels, pa.int32()), pa.array(near[0], pa.int32()), pa.array(near[1], pa.int32()),
                 pa.array([f.tobytes() for f in field.features], pa.binary())], ["place", "label", "before", "repeated", "features"])

    rows = docs.select("text").mapInArrow(examples, "place long, label int, before int, repeated int, features binary").orderBy("place", "features").limit(sample_tokens).toArrow()
    label = rows["label"].to_numpy()
    x = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(len(label), N_FEATURES)
    w, wanted = np.zeros((x.shape[1], OTHER + 1)), np.eye(OTHER + 1)[label]
    for _ in range(400 if len(x) else 0):
        score = x @ w
        chance = np.exp(score - np.logaddexp.reduce(score, axis=1, keepdims=True))
        w += 1.0 * (x.T @ (wanted - chance) / len(x) - 1e-4 * w)
    pairs = [affinity(side[side >= 0], label[side >= 0]) for side in (rows["before"].to_numpy(), rows["repeated"].to_numpy())]
    return Model(w, pairs[0], (pairs[1] + pairs[1].T) / 2)


def hash_of(text: str) -> int:
    """A number for a text that is the same in every process."""
    return zlib.crc32(text.encode())


def find_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: all spans (kind, start, end in characters, end exclusive), and whether a rule found them."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            marked = marked_rows(batch["text"])
            texts = batch["text"].take(pa.array(marked)).to_pylist()
            ruled = [rule_spans(t) for t in texts]
            field = Field(texts, ruled)
            found = [[(*s, True) for s in spans] for spans in ruled]
            if field.doc:
                chance = model.label(field)
                best = chance.argmax(1)
                for i in np.flatnonzero((best != OTHER) & (chance.max(1) >= SURE) & (np.array(field.labels) == OTHER)).tolist():
                    start, end = field.span[i]
                    found[field.doc[i]].append((start, int(best[i]), end, False))
            spans = [[] for _ in range(batch.num_rows)]
            for row, own in zip(marked.tolist(), found):
                spans[row] = [{"kind": KINDS[k], "start": a, "end": b, "by_rule": r} for a, k, b, r in sorted(own)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, span)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data by kind, and where it is, for every document."""
    docs = read_table(spark, folder, "documents")
    ruled = F.filter("spans", lambda s: s["by_rule"])
    count = lambda kind: F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_personal_data(docs, train(docs)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(text(ruled), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
