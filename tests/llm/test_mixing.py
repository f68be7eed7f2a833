"""The splitting tree: how blocks of sources are shared among output shards."""

import numpy as np
import pytest

from telemask.llm import mixing
from tests.llm.test_corpus_operators import documents, text


@pytest.mark.parametrize("sizes", [{"a": 300_000, "b": 700_000, None: 90_000}, {"a": 17 * 10**12, "b": 3 * 10**12}, {"a": 3}, {"a": 0}])
def test_shard_quotas_are_fair_samples(sizes):
    shares = mixing.plan_shares(sizes, mixing.repeating_weights, max(mixing.SHARD_WORDS, sum(sizes.values()) // 100), 7)
    quotas = np.array([np.diff(s.until, prepend=0) for s in shares.values()]).T
    blocks = quotas.sum(0)
    assert blocks.tolist() == [s.passes * s.blocks + s.last_blocks for s in shares.values()] and blocks.sum() < 10**9
    if blocks.sum() > 1000:
        assert len(quotas) >= 64 and np.ptp(quotas.sum(1)) <= np.log2(len(quotas)) + 1
        expected = blocks / len(quotas)
        assert (np.abs(quotas - expected) < 6 * np.sqrt(expected) + 1).all()


def test_documents_are_spread_over_the_shards(spark):
    rows = mixing.plan_mix(documents(spark, [text(i, 60) for i in range(600)])).collect()
    shards = np.bincount([t.shard for r in rows for t in r.takes], [t.words for r in rows for t in r.takes])
    assert len(shards) == 64 and shards.min() > 0.3 * shards.mean() and shards.max() < 2 * shards.mean()
