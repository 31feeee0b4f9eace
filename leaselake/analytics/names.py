"""Fuzzy matching of property names within a city.

Names are compared as trigram sets, with MinHash LSH generating the candidate pairs. At a similarity
of 0.7 the false negative rate is 1 in 3,000; identical sets always match.

Names with a long common stem still produce skewed LSH buckets, so oversized buckets are split by
prefix filtering, which loses no matches. With each city's n-grams ordered rarest first, two sets
with enough overlap have their first two shared n-grams within a short prefix of both. Sets in those
buckets are therefore also keyed by pairs of their rarest n-grams (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008; Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from leaselake.functions.text import to_lower_alphanumeric
from leaselake.operators.keyed import null_safe_join, last_row_per_key
from leaselake.workspace import materialize, repartition_if_few_splits

_N_BANDS = 64
# Minimum per-band collision probability for a pair exactly at the similarity threshold.
_MIN_BAND_COLLISION_PROB = 0.11
_MAX_SETS_PER_BUCKET = 4
# Names with more n-grams than this use single n-gram signatures, as they would have too many pairs.
_MAX_GRAMS_FOR_PAIRS = 100
# Salt the join for names shared by many ids, using one salt value per this many ids.
_IDS_PER_PART = 500


def find_similar_names(
    history: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return id pairs within a city whose latest names have Jaccard similarity >= `threshold`.

    Identical n-gram sets are deduplicated before comparison, and matches are expanded back to ids.
    """
    id_ngrams = materialize(_build_ngram_sets(history), "names")
    sets = id_ngrams.groupBy("city", "grams").agg(
        F.min("id").alias("set_id"), ceil(count("*") / _IDS_PER_PART).alias("n_parts")
    )
    members = null_safe_join(id_ngrams, sets, ["city", "grams"])

    sorted_sets = materialize(_sort_ngrams_by_rarity(sets), "grams")
    self_pairs = sorted_sets.select("city", "set_id", "set_id", "n_parts", lit(1.0))
    set_pairs = _find_similar_sets(
        repartition_if_few_splits(sorted_sets, "set_id"), threshold
    ).union(self_pairs)

    left_expanded = null_safe_join(
        set_pairs, members.select("set_id", "id").toDF("set_a", "a"), ["set_a"]
    )
    salts = explode(sequence(lit(0), col("n_parts") - 1))
    pairs = null_safe_join(
        left_expanded.withColumn("part", pmod(xxhash64("a"), "n_parts")),
        members.select("set_id", "id", salts).toDF("set_b", "b", "part"),
        ["set_b", "part"],
    )
    return pairs.filter((col("set_a") != col("set_b")) | (col("a") < col("b"))).select(
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        "city",
        "similarity",
    )


def _build_ngram_sets(history: DataFrame) -> DataFrame:
    order_by = ["ingested_at", "unit_id"]
    latest = last_row_per_key(
        history.select("id", "name", "city", *order_by).dropna(), ["id"], order_by
    )
    ngrams = regexp_extract_all(to_lower_alphanumeric("name"), lit("(?=(...))"))
    sets = latest.select(
        "id", "city", sort_array(array_distinct(ngrams)).alias("grams")
    )
    return sets.filter(F.size("grams") > 0)


def _sort_ngrams_by_rarity(sets: DataFrame) -> DataFrame:
    """Sort each set's `grams` rarest first and add `bits`, a 64-bit bitmap of their hashes."""
    ngrams = sets.withColumn("gram", explode("grams"))
    frequencies = ngrams.groupBy("city", "gram").count()
    return (
        null_safe_join(_hint_merge_join(ngrams), frequencies, ["city", "gram"])
        .groupBy("city", "set_id", "n_parts")
        .agg(
            sort_array(collect_list(struct("count", "gram")))["gram"].alias("grams"),
            expr("bit_or(shiftleft(1L, hash(gram) & 63))").alias("bits"),
        )
    )


def _find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets that meet the threshold, with the second set's `n_parts`."""
    size_a, size_b = col("size_a"), col("size_b")

    def meets_threshold(intersection_size: Column) -> Column:
        union_size = size_a + size_b - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    # Each differing bit implies an n-gram found in only one set. This bound prunes most pairs.
    max_overlap = (
        size_a + size_b - bit_count(col("bits_a").bitwiseXOR(col("bits_b")))
    ) / 2
    pairs = (
        _candidates(sets, threshold)
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (col("set_a") < col("set_b")))
        )
        .filter(meets_threshold(least(max_overlap, size_a)))
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
    pairs = null_safe_join(
        pairs, sets.select("set_id", "grams").toDF("set_a", "grams_a"), ["set_a"]
    )
    pairs = null_safe_join(pairs, sets.withColumnRenamed("set_id", "set_b"), ["set_b"])
    overlap = F.size(array_intersect("grams_a", "grams"))
    similarity = (overlap / (size_a + size_b - overlap)).alias("similarity")
    matches = pairs.filter(meets_threshold(overlap))
    return matches.select("city", "set_a", "set_b", "n_parts", similarity)


def _candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of sets, with one row per shared bucket and signature."""
    bucketed = materialize(_assign_lsh_buckets(sets, threshold), "buckets")
    shared_buckets = bucketed.groupBy("bucket").count().filter(col("count") > 1)
    bucketed = materialize(
        null_safe_join(bucketed, shared_buckets, ["bucket"]), "buckets"
    )
    is_oversized = col("count") > _MAX_SETS_PER_BUCKET

    def build_join_side(suffix: str, min_overlap_ratio: Fraction) -> DataFrame:
        signatures = _add_signatures(sets, threshold, min_overlap_ratio).select(
            "set_id", "signatures"
        )
        oversized = bucketed.filter(is_oversized).join(signatures, "set_id")
        with_signatures = (
            bucketed.filter(~is_oversized)
            .withColumn("signatures", array(lit("")))
            .unionByName(oversized)
        )
        exploded = with_signatures.select(
            "bucket", explode("signatures"), "set_id", "size", "bits"
        )
        return exploded.toDF(
            "bucket", "signature", f"set_{suffix}", f"size_{suffix}", f"bits_{suffix}"
        )

    # The smaller set of a similar pair needs a higher overlap ratio, so its prefix is shorter.
    # Names with a long common stem then collide only if their endings are short enough to match.
    smaller = build_join_side("a", 2 * threshold / (1 + threshold))
    larger = build_join_side("b", threshold)
    return smaller.join(_hint_merge_join(larger), ["bucket", "signature"])


def _assign_lsh_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set one `bucket` per band, with as many rows per band as the threshold allows."""
    rows_per_band = max(
        n for n in range(1, 17) if n == 1 or threshold**n >= _MIN_BAND_COLLISION_PROB
    )
    minhashes = [
        F.min(xxhash64(col("band") * rows_per_band + row, "gram"))
        for row in range(rows_per_band)
    ]
    hashes = transform("grams", lambda ngram: xxhash64("city", ngram))
    return (
        sets.select(
            "set_id", F.size("grams").alias("size"), "bits", hashes.alias("hashes")
        )
        .withColumn("band", explode(sequence(lit(1), lit(_N_BANDS))))
        .withColumn("gram", explode_outer("hashes"))
        .groupBy("set_id", "size", "bits", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _add_signatures(
    sets: DataFrame, threshold: Fraction, min_overlap_ratio: Fraction
) -> DataFrame:
    """Add prefix-filter `signatures`, such that any two matching sets share at least one."""
    size, prefix = F.size("grams"), col("rarest")

    def pair_with_later_ngrams(ngram: Column, index: Column) -> Column:
        later_ngrams = F.slice(prefix, index + 2, F.size(prefix))
        return transform(later_ngrams, lambda other: concat(ngram, other))

    # Very small and very large sets use single n-grams, as do all sizes that can match them.
    is_small = size <= int(1 / threshold)
    is_large = size > int(_MAX_GRAMS_FOR_PAIRS * threshold)
    singles = when(is_small | is_large, prefix)
    pairs = when(
        size <= _MAX_GRAMS_FOR_PAIRS, flatten(transform(prefix, pair_with_later_ngrams))
    )
    return (
        sets.withColumn(
            "rarest",
            F.slice("grams", 1, size - _ceil_fraction(size, min_overlap_ratio) + 2),
        )
        .withColumn("signatures", flatten(array_compact(array(singles, pairs))))
        .drop("rarest")
    )


def _hint_merge_join(exploded: DataFrame) -> DataFrame:
    # Spark's size estimate ignores the rows added by explode, so it could wrongly broadcast this.
    return exploded.hint("merge")


def _ceil_fraction(value: Column, fraction: Fraction) -> Column:
    """Multiply an integer column by `fraction` and round up."""
    return ceil(value.cast("bigint") * fraction.numerator / fraction.denominator).cast(
        "int"
    )
