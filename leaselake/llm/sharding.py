"""Uniformly shuffle rows into shards of exact sizes, in native SQL.

This follows Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003).
Under a uniform permutation, the row counts sent from each partition to each shard form a
hypergeometric matrix. Sampling that matrix first lets each partition assign its rows to shards
independently.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from leaselake.llm.columns import (
    bind_once,
    broadcast_if_small,
    alias_columns,
    unused_column_prefix,
)
from leaselake.workspace import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_RANK_BITS = 33
# The probability mass beyond `_TAIL_CUTOFF * (stddev + 1)` from the mean is less than 2^-53.
_TAIL_CUTOFF = 10
_LEVELS_PER_EXCHANGE = 8
_BANDS_PER_TASK = 16


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Every permutation is equally likely. Shard sizes differ by at most one, with the larger shards
    first. The result is deterministic for a given seed and input partitioning.

    Assignment does not depend on column values, so nulls, long texts and duplicate rows need no
    special handling and there are no hot keys. Existing `shard` and `slot` columns are overwritten,
    and empty input returns an empty result.

    The rows are materialized once, which keeps their partitioning stable if an executor is lost,
    and shuffled once. The allocation matrix is sampled on the executors, and no shard has to be
    processed by a single task.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    payload_columns = [f"column{i}" for i in range(len(df.columns))]
    permuted = materialize(
        _permute_within_partitions(df.toDF(*payload_columns), seed), "permuted"
    )

    partition_sizes = permuted.groupBy("source").agg(F.count("*").alias("n_rows"))
    n_partitions, n_rows = partition_sizes.agg(F.count("*"), F.sum("n_rows")).first()
    matrix = materialize(
        _sample_allocation_matrix(
            partition_sizes, n_partitions, n_rows or 0, n_shards, seed
        ),
        "matrix",
    )
    matrix = broadcast_if_small(matrix, 8 * n_partitions * (n_shards + 8))
    sharded = _with_shard(permuted.join(matrix, "source"), n_shards)

    n_tasks = max(
        n_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shuffled = _permute_within_shards(
        sharded, math.ceil(_BANDS_PER_TASK * n_tasks / n_shards), seed
    )
    temp_names = {name: unused_column_prefix(df) + name for name in ("shard", "slot")}
    return (
        shuffled.select(*payload_columns, *temp_names)
        .toDF(*df.columns, *temp_names.values())
        .withColumns({name: col(temp_name) for name, temp_name in temp_names.items()})
        .drop(*temp_names.values())
    )


def sample_hypergeometric(
    good: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of `good` items in `draws` draws without replacement from `total` items.

    Uses weighted reservoir sampling in one pass over the possible counts. Each count's weight is
    derived from the previous one, and the count is selected with probability equal to its weight
    divided by the cumulative weight.
    """

    def sample(params: Column) -> Column:
        success_prob = params.good / greatest(params.total, lit(1))
        mean = params.draws * success_prob
        population_correction = (params.total - params.draws) / greatest(
            params.total - 1, lit(1)
        )
        half_width = _TAIL_CUTOFF * (
            sqrt(mean * (1 - success_prob) * population_correction) + 1
        )
        bad_minus_draws = params.total - params.good - params.draws
        min_count = greatest(lit(0), -bad_minus_draws, floor(mean - half_width))
        max_count = least(params.good, params.draws, ceil(mean + half_width))

        def update_reservoir(state: Column, count: Column) -> Column:
            mass = state.mass + state.weight
            is_selected = (
                _deterministic_uniform(params.seed, count) * mass <= state.weight
            )
            pmf_ratio = (
                (params.good - count)
                / (count + 1)
                * (params.draws - count)
                / (bad_minus_draws + count + 1)
            )
            chosen = when(is_selected, count).otherwise(state.chosen)
            return _named_struct(
                chosen=chosen, mass=mass, weight=state.weight * pmf_ratio
            )

        initial_state = _named_struct(chosen=min_count, mass=lit(0.0), weight=lit(1.0))
        return aggregate(
            sequence(min_count, max_count), initial_state, update_reservoir
        ).chosen

    counts = {"good": good, "total": total, "draws": draws}
    return bind_once(
        _named_struct(
            seed=seed, **{name: n.cast("long") for name, n in counts.items()}
        ),
        sample,
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*alias_columns(fields))


def _deterministic_uniform(*seeds: Column) -> Column:
    """Return a uniform value in [0, 1) that, unlike `rand`, is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's partition id as `source` and a random, zero-based `rank` in that partition."""
    sort_key = xxhash64(lit(seed), lit("source"), monotonically_increasing_id())
    rank = monotonically_increasing_id().bitwiseAND((1 << _RANK_BITS) - 1)
    permuted = df.withColumn("order", sort_key).sortWithinPartitions("order")
    return permuted.withColumns({"source": spark_partition_id(), "rank": rank}).drop(
        "order"
    )


def _sample_allocation_matrix(
    partition_sizes: DataFrame, n_partitions: int, n_rows: int, n_shards: int, seed: int
) -> DataFrame:
    """Sample the rank `bounds` of each `source`: ranks >= `bounds[s]` go to shard `s` or later.

    Blocks of source partitions with known bounds are recursively halved, using one multivariate
    hypergeometric sample per split.
    """
    base_size, remainder = (lit(n).cast("long") for n in divmod(n_rows, n_shards))
    shards = sequence(lit(0), lit(n_shards))
    blocks = partition_sizes.agg(
        sort_array(collect_list(struct("source", "n_rows"))).alias("sources")
    )
    blocks = blocks.withColumn(
        "bounds", transform(shards, lambda s: s * base_size + least(s, remainder))
    )

    halves = _split_block(col("sources"), col("bounds"), seed)
    for level in range(1, max(n_partitions - 1, 0).bit_length() + 1):
        blocks = blocks.select(inline(halves)).filter(size("sources") > 0)
        if level % _LEVELS_PER_EXCHANGE == 0:
            parallelism = partition_sizes.sparkSession.sparkContext.defaultParallelism
            blocks = blocks.repartition(parallelism, col("sources")[0].source)
    return blocks.select(explode("sources.source").alias("source"), "bounds")


def _split_block(sources: Column, bounds: Column, seed: int) -> Column:
    """Split a block in two, sampling the left half's row count from each shard's quota in turn."""
    middle = shiftright(size(sources), 1)
    left = F.slice(sources, 1, middle)
    right = F.slice(sources, middle + 1, size(sources))
    block_seed = xxhash64(lit(seed), sources[0].source, size(sources))

    def sample_left_bounds(n_rows: Column) -> Column:
        def append_bound(left_bounds: Column, shard: Column) -> Column:
            count = sample_hypergeometric(
                good=bounds[shard + 1] - bounds[shard],
                total=element_at(bounds, -1) - bounds[shard],
                draws=n_rows - left_bounds[shard],
                seed=xxhash64(block_seed, shard),
            )
            return array_append(left_bounds, left_bounds[shard] + count)

        shards = sequence(lit(0), size(bounds) - 2)
        return aggregate(shards, array(lit(0)).cast("array<long>"), append_bound)

    def build_halves(left_bounds: Column) -> Column:
        right_bounds = zip_with(
            bounds, left_bounds, lambda bound, left_bound: bound - left_bound
        )
        return array(
            _named_struct(sources=left, bounds=left_bounds),
            _named_struct(sources=right, bounds=right_bounds),
        )

    n_left_rows = aggregate(
        left.n_rows, lit(0).cast("long"), lambda total, n: total + n
    )
    return bind_once(bind_once(n_left_rows, sample_left_bounds), build_halves)


def _with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Add `shard` by binary searching for each row's `rank` in its source partition's `bounds`."""
    df = df.withColumn("shard", lit(0))
    for bit in reversed(range(n_shards.bit_length())):
        candidate = col("shard") + (1 << bit)
        should_advance = get("bounds", candidate) <= col("rank")
        df = df.withColumn(
            "shard", when(should_advance, candidate).otherwise(col("shard"))
        )
    return df.drop("bounds")


def _permute_within_shards(df: DataFrame, n_bands: int, seed: int) -> DataFrame:
    """Shuffle the rows and add `slot`, each row's position in a random ordering of its shard.

    The ordering is split into bands, which are numbered independently and then offset by the total
    size of the preceding bands. Counting the band sizes reads only the materialized ranks.
    """
    sort_key = _deterministic_uniform(
        lit(seed), lit("shard"), col("source"), col("rank")
    )
    df = df.withColumns({"order": sort_key, "band": floor(sort_key * n_bands)})
    n_preceding = F.sum("count").over(
        Window.partitionBy("shard").orderBy("band")
    ) - col("count")
    band_offsets = (
        df.groupBy("shard", "band")
        .count()
        .select("shard", "band", n_preceding.alias("shift"))
    )
    band_window = Window.partitionBy("shard", "band").orderBy("order", "source", "rank")
    numbered = df.withColumn("slot", row_number().over(band_window) - 1)
    return numbered.join(band_offsets, ["shard", "band"]).withColumn(
        "slot", col("slot") + col("shift")
    )
