"""Whitening against numpy's own decomposition, on small vectors made here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemask.llm import whitening


def frame(spark, vectors):
    return spark.createDataFrame([(i % 50, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)],
                                 "vec_id long, vector array<double>, whitened_by string")


def test_components_match_numpy(spark):
    made = np.random.default_rng(3)
    vectors = made.normal(size=(3000, 6)) @ made.normal(size=(6, 6)) + 1e6
    odd = [None, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [], [1.0, 2.0]]
    df = frame(spark, [*vectors.tolist(), *odd]).repartition(5)
    found = whitening.whiten(df.withColumn("row", F.col("vector")[0]).withColumn("index", F.lit("other")), "vector", 4)
    centred = vectors - vectors.mean(0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(vectors))
    assert np.allclose(found.explained, variance[::-1][:4] / variance.sum(), rtol=1e-9) and found.identity_error < 1e-9
    rows = {r.row: r.whitened for r in found.rows.collect()}
    assert len(rows) == 3000 and set(found.rows.columns) == {"vec_id", "whitened_by", "row", "index", "whitened"}
    ours = np.array([rows[v] for v in vectors[:, 0]])
    plain = centred @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    assert np.allclose(ours * np.sign((ours * plain).sum(0)), plain, atol=1e-7)


@pytest.mark.parametrize("vectors,components", [([], None), ([None], None), ([[1, 2, 3]], None), ([[1, 2]] * 5, None), ([[0, 1], [2, 1], [4, 1]], 1), ([[0, 0], [1, 1], [2, 2]], 1)])
def test_components_without_variance_are_left_out(spark, vectors, components):
    found = whitening.whiten(frame(spark, vectors), "vector")
    assert len(found.explained) == (components or 0)
    assert [len(r.whitened) for r in found.rows.collect()] == ([components] * len(vectors) if components else [])


def test_vectors_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 4)
    vectors = np.random.default_rng(4).normal(size=(40, 10))
    found = whitening.whiten(frame(spark, vectors.tolist()), "vector", 3)
    assert found.identity_error < 1e-9 and found.rows.count() == 40
