"""Near-duplicate classes against an exact comparison of all pairs of small texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from telemask.llm import near_duplicates
from tests.llm.test_corpus_operators import documents, text


def exact_links(texts, factors):
    """All pairs at least 0.8 alike, each text held against all before it."""
    column = pa.array(texts)
    return [(i, int(j)) for i in range(1, len(texts))
            for j in np.flatnonzero(near_duplicates.similarity(column.slice(0, i), pa.array([texts[i]] * i), factors) >= near_duplicates.SIMILARITY)]


def classes(n, links):
    label = list(range(n))
    while True:
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def edited(words, pick, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("passage,size", [(0, 120), (70, 100)])
def test_classes_equal_an_exact_search(spark, passage, size):
    """Groups of near copies of many sizes, all of whose texts may share one long passage."""
    pick, common, texts = random.Random(passage), text(99, passage), []
    for group in range(40):
        words = text(5000 + group, size).split()
        texts += [f"{common} {edited(words, pick, pick.choice([0, 1, 1, 2]))}" for _ in range(pick.choice([1, 1, 2, 3, 25]))]
    pick.shuffle(texts)
    docs = documents(spark, texts)
    links = exact_links(texts, near_duplicates.rarity(docs.select("text")))
    label = classes(len(texts), links)
    found = dict(near_duplicates.near_duplicate_classes(docs).collect())
    joined = sum(found[a] == found[b] for a, b in links)
    assert joined >= 0.98 * len(links) and all(label[i] == label[found[i]] for i in range(len(texts)))


def test_no_partner_is_left_out_in_a_large_band(spark, monkeypatch):
    """Every pair is found where many texts share a passage, however few likely partners are tried and however small the cells are."""
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 1)
    monkeypatch.setattr(near_duplicates, "CELL_SIZE", 10_000)
    pick, common, texts = random.Random(5), text(77, 200), []
    for group in range(150):  # texts of one group are at least 0.85 alike, others at most 0.75
        own = text(7000 + group, 50).split()
        texts += [f"{common} {edited(own, pick, 2)}" for _ in range(2)]
    pick.shuffle(texts)
    docs = documents(spark, texts)
    label = classes(len(texts), exact_links(texts, near_duplicates.rarity(docs.select("text"))))
    assert len(set(label)) == 150
    assert dict(near_duplicates.near_duplicate_classes(docs).collect()) == dict(enumerate(label))


@pytest.mark.parametrize("few_tasks", ["true", "false"])
def test_components_of_chains_and_stars(spark, few_tasks):
    links = [(i + 1, i) for i in range(100, 160)] + [(500, i) for i in range(400, 440)] + [(7, 3), (3, 7), (9, 7)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", few_tasks)
    try:
        found = dict(near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 400 for i in (*range(400, 440), 500)}, 3: 3, 7: 3, 9: 3}
