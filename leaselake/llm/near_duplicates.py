"""Near-duplicate clustering using an inverted-index join on MinHash signatures.

1. Collapse rows with identical shingle sets into one node.
2. Index each node under every coordinate-value pair of its signature and count the posting lists.
3. Apply prefix filtering. Two nodes that collide in t of k coordinates must share a posting list
   that is among the k - t + 1 shortest of each node (its prefix). Most nodes share none of their
   prefix lists and need no further work.
4. Group posting lists with the same smallest node into a bucket, so near duplicates are compared
   once rather than once per coordinate. Split each bucket into blocks of bounded size. Each task
   joins a pair of blocks (a tile): it merges the prefix lists, skips the long lists, counts
   collisions and verifies candidates against the full shingle sets.
5. In the first pass, compare each block only with its bucket's first block, which connects a large
   group of near duplicates in linear work. In the second pass, compare the nodes outside a bucket's
   largest cluster with all other nodes, so no edge between clusters is missed.
6. If a bucket has many such nodes (e.g. pages generated from one template), first count the
   shingles unique to each node. Nodes with too many unique shingles cannot match and are pruned.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from leaselake.llm.batches import encode_utf8, apply_chunked_udf
from leaselake.llm.columns import (
    broadcast_if_small,
    alias_columns,
    row_identity,
    unused_column_prefix,
    text_or_empty,
    join_lookup,
)
from leaselake.llm.minhash import COORDINATE_MASK, MinHashConfig, SignatureIndex
from leaselake.operators.graph import find_connected_components
from leaselake.operators.keyed import top_k_per_key, null_safe_join
from leaselake.workspace import materialize

BLOCK_SHINGLES = 500_000
# Fixed weight added to each node's shingle count. This also bounds the number of nodes per block.
_NODE_BASE_WEIGHT = 1000
# Above this many open blocks, counting a bucket's shingles is cheaper than joining all its tiles.
_OPEN_BLOCKS_THRESHOLD = 3
# Sentinel group for nodes too dissimilar to match each other. Never used as a cluster id.
_DISSIMILAR_GROUP_ID = -1
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SKETCH_SCHEMA = (
    "n_shingles long, digest_high long, digest_low long, signature array<long>"
)
_LOOKUP_ROW_BYTES = 64


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns each row's id, `n_shingles`, `component_id` (the smallest id in its connected component)
    and `kept` (whether its id equals `component_id`).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle. Null or blank text has no shingles and forms its own cluster. A row
    with a null id can still connect other rows, but is `kept` only if every id in its cluster is
    null. Duplicate rows get identical results, and rows that share only an id are clustered
    independently. Long texts are not truncated, other columns are dropped, and empty input produces
    empty output. `block_shingles` bounds memory per task and does not affect the result.
    """
    clusters = _classes(docs, minhash, doc_id, text, block_shingles)
    return clusters.select(
        col("doc_id").alias(doc_id), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as `kept`, with all their columns.

    Rows with the same id and text are returned only once.
    """
    clusters = _classes(docs, minhash, doc_id, text, BLOCK_SHINGLES)
    row_key = row_identity(doc_id, text)
    n_kept_col = unused_column_prefix(docs)
    kept_counts = clusters.groupBy(*row_key).agg(count_if("kept").alias(n_kept_col))
    duplicate_keys = materialize(kept_counts.filter(col(n_kept_col) != 1), "copies")
    rows = join_lookup(docs, row_key, _broadcast_lookup_if_small(duplicate_keys))
    unique_rows = rows.filter(isnull(n_kept_col))
    if duplicate_keys.filter(col(n_kept_col) > 1).isEmpty():
        return unique_rows.drop(n_kept_col)
    duplicate_rows = rows.filter(col(n_kept_col) > 1)
    rank_col = unused_column_prefix(rows)
    order_by = [struct(*(docs[i] for i in range(len(docs.columns)))).cast("string")]
    deduplicated = top_k_per_key(
        duplicate_rows, list(row_key.values()), order_by, 1, rank_col
    )
    return unique_rows.union(deduplicated.drop(rank_col)).drop(n_kept_col)


def _broadcast_lookup_if_small(lookup: DataFrame) -> DataFrame:
    return broadcast_if_small(lookup, _LOOKUP_ROW_BYTES * lookup.count())


def _classes(
    docs: DataFrame, minhash: MinHashConfig, doc_id: str, text: str, block_shingles: int
) -> DataFrame:
    texts = docs.select(
        *alias_columns(row_identity(doc_id, text)), text_or_empty(text).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, minhash), "sketches")
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy(*_DIGEST_COLUMNS)
    node_id = F.min("row_no").alias("node")

    prefixes = _build_prefix_lists(
        by_digest.agg(node_id, first("signature").alias("signature")), minhash
    )
    roots = _find_component_roots(
        _with_texts(prefixes, sketches, texts), minhash, block_shingles
    )

    nodes = _with_root(by_digest.agg(node_id, F.min("doc_id").alias("first_id")), roots)
    components = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    digest_components = null_safe_join(nodes, components, ["root"]).select(
        *_DIGEST_COLUMNS, "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return null_safe_join(
        sketches, digest_components, _DIGEST_COLUMNS, "left"
    ).withColumns(
        {
            "component_id": component_id,
            "kept": col("doc_id").eqNullSafe(component_id),
        }
    )


def _compute_sketches(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> dict:
        shingle_sets = minhash.shingle_sets(encode_utf8(chunk))
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), "<i8"
        )
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest_high": digests[::2],
            "digest_low": digests[1::2],
            "signature": list(minhash.signatures(shingle_sets)),
        }

    sketches = texts.select(
        "doc_id",
        "fingerprint",
        apply_chunked_udf(sketch_chunk, _SKETCH_SCHEMA, texts.text).alias("s"),
    )
    row_no = monotonically_increasing_id().alias("row_no")
    return sketches.select("doc_id", "fingerprint", "s.*", row_no)


def _build_prefix_lists(nodes: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the `coordinates` and `buckets` of each node's shared prefix lists, shortest first.

    Nodes that share no prefix list are omitted.
    """
    postings = nodes.select("node", explode("signature").alias("entry"))
    list_stats = postings.groupBy("entry").agg(
        count("*").alias("length"), F.min("node").alias("bucket")
    )
    shared_postings = null_safe_join(
        postings, list_stats.filter(col("length") > 1), ["entry"]
    )
    sorted_lists = sort_array(collect_list(struct("length", "entry", "bucket")))
    suffix_length = minhash.min_collisions - 1
    prefix = F.slice("lists", 1, size("lists") - suffix_length)
    coordinates = transform(
        prefix.entry, lambda entry: entry.bitwiseAND(COORDINATE_MASK)
    )
    return (
        shared_postings.groupBy("node")
        .agg(sorted_lists.alias("lists"))
        .filter(size("lists") > suffix_length)
        .select(
            "node", coordinates.alias("coordinates"), prefix.bucket.alias("buckets")
        )
    )


def _with_texts(
    prefixes: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add a representative `text` and `weight` to each node. No other texts are materialized."""
    weight = (col("n_shingles") + _NODE_BASE_WEIGHT).alias("weight")
    source_rows = sketches.select(
        col("row_no").alias("node"), "doc_id", "fingerprint", weight
    )
    candidates = materialize(prefixes.join(source_rows, "node"), "prefixes")
    lookup = _broadcast_lookup_if_small(
        candidates.select("doc_id", "fingerprint", "node")
    )
    node_texts = null_safe_join(texts, lookup, ["doc_id", "fingerprint"]).select(
        "node", "text"
    )
    return materialize(
        candidates.join(node_texts.dropDuplicates(["node"]), "node"), "candidates"
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_component_roots(
    candidates: DataFrame, minhash: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Return (`node`, `root`) for every node connected to a node with a smaller id."""
    members = candidates.select(
        "node", "weight", explode(array_distinct("buckets")).alias("bucket")
    )
    members = materialize(_assign_blocks(members, lit(True), block_shingles), "seats")
    first_pass = members.withColumns({"n_open": lit(1), "root": col("node")})
    roots = find_connected_components(_find_edges(first_pass, candidates, minhash))

    remaining = members.filter(col("block") > 0).select("bucket", "node", "weight")
    if remaining.isEmpty():
        return roots
    remaining = _with_root(remaining, roots).withColumn("camps", array("root"))
    remaining = materialize(
        _block_around_largest_group(remaining, block_shingles), "seats"
    )
    needs_pruning = col("n_open") > _OPEN_BLOCKS_THRESHOLD
    if not remaining.filter(needs_pruning).isEmpty():
        pruned = _prune_bucket_members(
            remaining.filter(needs_pruning), candidates, minhash
        )
        remaining = remaining.filter(~needs_pruning).unionByName(
            _block_around_largest_group(pruned, block_shingles)
        )
    new_edges = materialize(_find_edges(remaining, candidates, minhash), "links")
    return (
        roots
        if new_edges.isEmpty()
        else find_connected_components(roots.union(new_edges))
    )


def _block_around_largest_group(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign blocks, placing members outside their bucket's largest group (by weight) in open ones.

    The `camps` column lists each member's groups. A group is a set of nodes that need not be
    compared with each other, such as an existing cluster.
    """
    members = members.select("bucket", "node", "weight", "root", "camps")
    group_members = members.withColumn("camp", explode("camps"))
    group_weights = group_members.groupBy("bucket", "camp").agg(
        F.sum("weight").alias("weight")
    )
    largest_groups = group_weights.groupBy("bucket").agg(
        F.max(struct("weight", "camp")).camp.alias("largest")
    )
    is_open = ~array_contains("camps", col("largest"))
    return _assign_blocks(
        null_safe_join(members, largest_groups, ["bucket"]), is_open, block_shingles
    )


def _prune_bucket_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Drop members that cannot match any other, and group those that cannot match each other.

    For a node with n shingles, u of them unique to it, the Jaccard similarity to a node with v
    unique shingles is at most (n - u) / (n + v). If this is below the threshold for v = 0, the node
    has no match and is dropped. If it is below the threshold for v = u, the node is added to the
    dissimilar group: for any two such nodes, the bound of the one with fewer unique shingles rules
    out a match.
    """

    def hash_shingles(chunk: pa.Array) -> dict:
        return {
            "hashes": [
                shingles.view(np.int64)
                for shingles in minhash.shingle_sets(encode_utf8(chunk))
            ]
        }

    texts = candidates.join(members, "node", "left_semi")
    hashes = apply_chunked_udf(hash_shingles, "hashes array<long>", col("text")).hashes
    shingle_counts = (
        texts.select("node", explode(hashes).alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_nodes"), F.min("node").alias("node"))
    )
    unique_counts = (
        shingle_counts.filter(col("n_nodes") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )

    n_shingles = col("weight") - _NODE_BASE_WEIGHT
    n_unique = coalesce("own", lit(0))

    def can_match(other_n_unique: Column) -> Column:
        return 100 * (n_shingles - n_unique) >= minhash.min_percent * (
            n_shingles + other_n_unique
        )

    groups = when(can_match(n_unique), col("camps")).otherwise(
        array_append("camps", _DISSIMILAR_GROUP_ID)
    )
    matchable = members.join(unique_counts, "node", "left").filter(can_match(lit(0)))
    return materialize(matchable.withColumn("camps", groups), "seats")


def _assign_blocks(
    members: DataFrame, is_open: Column, block_shingles: int
) -> DataFrame:
    """Hash-partition each bucket into `n_blocks` blocks and add each member's `block`.

    Members matching `is_open` go to the first `n_open` blocks. These open blocks are the ones that
    get compared with every block in the bucket.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_shingles)

    bucket_sizes = members.groupBy("bucket").agg(
        count_blocks(is_open).alias("n_open"),
        (count_blocks(is_open) + count_blocks(~is_open)).alias("n_blocks"),
        count("*").alias("n_seats"),
    )
    n_open = col("n_open")
    member_hash = xxhash64("bucket", "node")
    block = when(is_open, pmod(member_hash, n_open)).otherwise(
        n_open + pmod(member_hash, col("n_blocks") - n_open)
    )
    active_buckets = bucket_sizes.filter((n_open > 0) & (col("n_seats") > 1))
    return null_safe_join(members, active_buckets, ["bucket"]).withColumn(
        "block", block
    )


def _find_edges(
    members: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Find edges between clusters (`root`) by joining open blocks with every block in a bucket."""
    block = col("block")
    other_block = col("other")
    n_tiles = when(block < col("n_open"), col("n_blocks")).otherwise(col("n_open"))
    tiles = members.withColumn("other", explode(sequence(lit(0), n_tiles - 1))).select(
        *("bucket", "block", "node", "root"),
        least(block, other_block).alias("low"),
        greatest(block, other_block).alias("high"),
    )

    def join_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _join_tile(minhash, *(scalar.as_py() for scalar in key), tile)

    tile_rows = tiles.join(
        candidates.select("node", "coordinates", "buckets", "text"), "node"
    )
    return tile_rows.groupBy("bucket", "low", "high").applyInArrow(
        join_tile, "node long, root long"
    )


def _join_tile(
    minhash: MinHashConfig, bucket: int, low_block: int, high_block: int, tile: pa.Table
) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    blocks = tile["block"].to_numpy()
    roots = tile["root"].to_numpy()
    prefixes = tile["coordinates"].to_numpy()
    buckets = tile["buckets"].to_numpy()
    index = SignatureIndex(minhash, encode_utf8(tile["text"]), roots)
    high_start = np.searchsorted(blocks, high_block)
    pairs = [
        (i, j)
        for i in np.flatnonzero(blocks[:-1] == low_block)
        for j in index.link(
            i, max(i + 1, high_start), prefixes[i], buckets[i] == bucket
        )
    ]
    edges = roots[np.array(pairs, np.int64).reshape(-1, 2)]
    return pa.table({"node": edges[:, 0], "root": edges[:, 1]})
