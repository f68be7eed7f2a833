"""Toxicity scores from weak supervision.

Words and word beginnings that are over-represented in toxic examples become
voters. A generative label model estimates how often each voter speaks up on
toxic and on clean texts, discounts voters that repeat each other, and turns
all votes (the given label is one more, fallible voter) into the probability
that a text is toxic. A linear classifier is trained on those probabilities
and scores whole texts inside Arrow batches.

Training uses a bounded sample of the labelled rows (``sample_rows``); scoring
covers every row. A null or empty text, or a text without words, gets the score
of a text in which no voter speaks. Without any toxic example every score is 0.
Repeated rows are scored alike; other columns are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.llm.text import BASE, mix, pieces, prefix_hashes, slice_hashes, utf8, word_spans
from telemask.sources.tables import read_table

SAMPLE_ROWS = 20_000
VOTERS = 256
THRESHOLD = 0.3
#: Examples that training works on at once, so that it needs little memory beside the votes.
EXAMPLES_AT_ONCE = 1024
#: Bytes of a word's beginning that can be a voter.
STEMS = range(4, 10)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and 52-bit hash of every word and word beginning, and each row's word count."""
    data, rows = utf8(texts, lower=True)
    first, last, at = word_spans(data, rows)
    prefix, owner = prefix_hashes(data), np.repeat(np.arange(len(texts)), np.diff(at))
    found = [(owner, slice_hashes(prefix, first, last))]
    for size in STEMS:
        longer = last - first > size
        stems = slice_hashes(prefix, first[longer], first[longer] + size)
        found.append((owner[longer], mix(stems + np.uint64(size * BASE % 2**64))))
    owners, hashes = (np.concatenate(x) for x in zip(*found))
    return owners, hashes >> np.uint64(12), np.diff(at)


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many examples, and toxic ones, each feature occurs."""
    for batch in pieces(batches):
        owners, hashes, _ = features(batch["text"])
        once = np.unique((owners.astype(np.uint64) << np.uint64(52)) | hashes)
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[(once >> np.uint64(52)).astype(np.int64)]
        hashes, where = np.unique(once & np.uint64(2**52 - 1), return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.astype(np.int64)), pa.array(np.bincount(where, minlength=len(hashes))),
             pa.array(np.bincount(where, toxic, len(hashes)).astype(np.int64))], ["feature", "docs", "toxic_docs"])


def count_votes(texts: pa.Array, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each voter's feature occurs in each text (rows x voters), and the word counts."""
    owners, hashes, n_words = features(texts)
    likely = np.zeros(1 << 16, bool)
    likely[(voters & np.uint64(0xFFFF)).astype(np.int64)] = True
    keep = np.flatnonzero(likely[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    where = np.searchsorted(voters, hashes[keep]).clip(max=len(voters) - 1)
    hit = voters[where] == hashes[keep]
    cells = owners[keep][hit] * len(voters) + where[hit]
    return np.bincount(cells, minlength=len(texts) * len(voters)).reshape(len(texts), -1), n_words


def inputs(votes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Classifier inputs: does a voter speak, how densely, and the same over all voters."""
    dense = np.log1p(200 * votes / np.maximum(n_words, 20)[:, None])
    total = votes.sum(1, keepdims=True)
    return np.hstack([votes > 0, dense, np.log1p(total), np.log1p(200 * total / np.maximum(n_words, 20)[:, None])]).astype(np.float32)


def in_parts(*arrays: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The same rows of all ``arrays``, ``EXAMPLES_AT_ONCE`` at a time."""
    for start in range(0, len(arrays[0]), EXAMPLES_AT_ONCE):
        yield tuple(x[start : start + EXAMPLES_AT_ONCE] for x in arrays)


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Probability that each example is toxic, by expectation-maximization over
    all voters' accuracies, with correlated voters sharing their weight."""
    said, chance = votes > 0, np.where(labels > 0, 0.95, 0.05)
    for _ in range(rounds):
        prior = chance.mean().clip(1e-3, 1 - 1e-3)
        spoke = sum(np.stack([c, 1 - c]) @ s.astype(np.float32) for c, s in in_parts(chance, said))
        on = ((spoke[0] + 0.5) / (chance.sum() + 1)).clip(1e-4, 1 - 1e-4)
        off = ((spoke[1] + 0.5) / ((1 - chance).sum() + 1)).clip(1e-4, 1 - 1e-4)
        squares, products = 0, 0
        for c, s in in_parts(chance, said):
            rest = s.astype(np.float32) - np.outer(c, on).astype(np.float32) - np.outer(1 - c, off).astype(np.float32)
            squares, products = squares + (rest**2).sum(0), products + rest.T @ rest
        spread = np.sqrt(squares) + 1e-6
        weight = 1 / np.abs(products / np.outer(spread, spread)).sum(0).clip(min=1)
        speaks, silent = weight * np.log(on / off), weight * np.log((1 - on) / (1 - off))
        odds = np.log(prior / (1 - prior)) + np.concatenate([s @ speaks + (1 - s.astype(np.float32)) @ silent for s, in in_parts(said)])
        right = (chance @ labels + 1) / (chance.sum() + 2), (1 - chance) @ labels / (1 - chance).sum().clip(1)
        right = [min(max(x, 0.01), 0.99) for x in right]
        odds += np.where(labels > 0, np.log(right[0] / right[1]), np.log((1 - right[0]) / (1 - right[1])))
        chance = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return chance


def fit_linear(parts: list[tuple[np.ndarray, np.ndarray]], ridge: float = 2.0, steps: int = 12) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method, from parts of the examples (inputs, labels); the last weight is the constant."""
    w = np.zeros(parts[0][0].shape[1] + 1)
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        slope, curve = penalty * w, np.diag(penalty)
        for x, y in parts:
            x = np.hstack([x, np.ones((len(x), 1))])
            p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
            slope += x.T @ (p - y)
            curve += (x * (p * (1 - p) + 1e-6)[:, None]).T @ x
        w -= np.linalg.solve(curve, slope)
    return w


class Classifier:
    """Scores texts; small enough to travel with each task."""

    def __init__(self, voters: np.ndarray, weights: np.ndarray | None):
        self.voters, self.weights = voters, weights

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-(inputs(*count_votes(texts, self.voters)) @ self.weights[:-1] + self.weights[-1]).clip(-30, 30)))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, voters: int = VOTERS) -> Classifier:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1; null: not labelled).

    At most ``sample_rows`` labels are used, chosen by a hash of doc_id.
    """
    chosen = (labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = examples.mapInArrow(count_features, "feature long, docs long, toxic_docs long").groupBy("feature").agg(
        F.sum("docs").alias("docs"), F.sum("toxic_docs").alias("toxic_docs"))
    by_label = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = by_label.get(1, 0), by_label.get(0, 0)
    if not toxic or not clean:
        return Classifier(np.zeros(1, np.uint64), None)
    share = F.col("docs") / (toxic + clean)
    lift = (F.col("toxic_docs") / toxic - (F.col("docs") - F.col("toxic_docs")) / clean) / F.sqrt(share * (1 - share) + 1e-6)
    best = counts.filter("toxic_docs > 1").withColumn("lift", lift).filter("lift > 0").orderBy(F.desc("lift"), "feature").limit(voters)
    names = np.sort(np.array([r["feature"] for r in best.collect()], np.uint64))
    if not len(names):
        return Classifier(np.zeros(1, np.uint64), None)

    def ballots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            votes, n_words = count_votes(batch["text"], names)
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array(n_words), pa.array([x.tobytes() for x in votes.clip(max=255).astype(np.uint8)], pa.binary())],
                ["toxic", "n_words", "votes"])

    rows = examples.mapInArrow(ballots, "toxic int, n_words long, votes binary").toArrow()
    votes = np.frombuffer(b"".join(rows["votes"].to_pylist()), np.uint8).reshape(-1, len(names))
    given = (rows["toxic"].to_numpy() > 0).astype(float)
    order = np.lexsort([*votes.T[:8], rows["n_words"].to_numpy(), given])  # the same model whatever the order of tasks
    votes, given, n_words = votes[order], given[order], rows["n_words"].to_numpy()[order]
    chance = label_model(votes, given)
    return Classifier(names, fit_linear([(inputs(v.astype(np.int64), n), c) for v, n, c in in_parts(votes, n_words, chance)]))


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id and score (0 to 1) of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model(batch["text"]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def reject_toxic(docs: DataFrame, model: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.filter(pa.array(model(batch["text"]) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, kept out of training to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(docs, labels.filter(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
