import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, std

from leaselake.llm import queries
from leaselake.llm.sharding import sample_hypergeometric, shuffle_into_shards
from tests.support import values


def expected_shard_positions(n_rows: int, n_shards: int) -> list[tuple]:
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


@pytest.mark.parametrize(
    "good, total, draws", [(3, 10, 5), (8, 10, 7), (400, 1000, 60), (1, 50, 1)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, total, draws):
    sample_col = sample_hypergeometric(lit(good), lit(total), lit(draws), col("id"))
    observed_counts = dict(spark.range(20_000).groupBy(sample_col).count().collect())
    for k in range(draws + 1):
        probability = (
            math.comb(good, k)
            * math.comb(total - good, draws - k)
            / math.comb(total, draws)
        )
        assert abs(observed_counts.get(k, 0) - 20_000 * probability) <= 5 * math.sqrt(
            20_000 * probability
        ) + (probability > 0)


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample_col = sample_hypergeometric(
        lit(10**8), lit(10**11), lit(5 * 10**10), col("id")
    )
    mean, stddev = (
        spark.range(64).select(sample_col.alias("n")).agg(avg("n"), std("n")).first()
    )
    assert abs(mean - 5 * 10**7) < 2500
    assert 3500 < stddev < 6500


def test_shuffle_is_uniform_and_deterministic(spark):
    df = spark.range(0, 30_000, numPartitions=30)
    baseline, same_seed, other_seed = (
        np.array(values(shuffle_into_shards(df, 20, seed), "id", "shard", "slot"))
        for seed in (0, 0, 1)
    )
    assert (baseline == same_seed).all()
    assert (baseline[:, 1] == other_seed[:, 1]).mean() == pytest.approx(
        1 / 20, abs=0.01
    )
    assert (baseline[1:, 1] == baseline[:-1, 1]).mean() == pytest.approx(
        1 / 20, abs=0.01
    )
    assert np.abs(np.corrcoef(baseline.T) - np.eye(3)).max() < 0.025
    # Round-robin assignment would give zero variance here, and skewed assignment too much.
    partition_shard_counts = list(
        Counter(zip(baseline[:, 0] // 1000, baseline[:, 1])).values()
    )
    assert np.var(partition_shard_counts) == pytest.approx(
        50 * (19 / 20) * (29 / 30), rel=0.25
    )


def test_falls_back_to_join_when_matrix_exceeds_broadcast_limit(
    spark, monkeypatch, settings
):
    monkeypatch.setattr("leaselake.llm.columns.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("leaselake.llm.sharding._LEVELS_PER_EXCHANGE", 2)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(0, 103, numPartitions=7).select(lit("same").alias("shard"))
    assert values(
        shuffle_into_shards(df, 4), "shard", "slot"
    ) == expected_shard_positions(103, 4)
