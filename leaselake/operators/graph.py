"""Graph reachability over edge tables. Each iteration is materialized to shared storage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
)

from leaselake.operators.keyed import null_safe_join
from leaselake.sources.partitioned import PartitionedTable
from leaselake.workspace import materialize, new_run_folder

# Most searches finish within this many hops and never need path doubling.
_HOPS_BEFORE_DOUBLING = 8
# Paths are doubled only if that adds at most this many paths, or the edge count if larger.
_EXTRA_PATH_BUDGET = 5_000_000


def compute_shortest_hops(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (`node`, `hops`) for all nodes reachable from distinct seeds via (`source`, `target`).

    Runs a breadth-first search until an iteration finds no new nodes. Edges into seeds are dropped
    up front; they are the majority when most nodes are seeds. In a deep search the remaining graph
    consists of sparse chains, so each iteration doubles its stride while the path count stays
    within budget.
    """
    spark = seeds.sparkSession
    schema = dict(seeds.dtypes) | {"hops": "int", "pass_no": "int"}
    visited = PartitionedTable(
        spark, new_run_folder(spark, "hops"), schema, ("pass_no",)
    )
    edges = edges.select("source", col("target").alias("node"), lit(1).alias("length"))
    paths = non_seed_edges = materialize(
        null_safe_join(edges, seeds, ["node"], "left_anti"), "paths"
    )

    frontier, depth, stride = seeds, 0, 1
    for pass_no in count(1):
        new_nodes = (
            null_safe_join(paths, frontier.toDF("source"), ["source"], "left_semi")
            .groupBy("node")
            .agg((F.min("length") + depth).alias("hops"), lit(pass_no).alias("pass_no"))
            .join(visited.read(), "node", "left_anti")
        )
        if not visited.write(new_nodes, [pass_no], gather=False):
            return seeds.withColumn("hops", lit(0)).union(
                visited.read().drop("pass_no")
            )
        depth += stride
        frontier = visited.read([pass_no]).filter(col("hops") == depth).select("node")
        if pass_no >= _HOPS_BEFORE_DOUBLING:
            remaining_paths = null_safe_join(
                paths, visited.read(), ["node"], "left_anti"
            )
            if _count_joined_paths(remaining_paths) <= max(
                _EXTRA_PATH_BUDGET, non_seed_edges.count()
            ):
                paths = materialize(_double_paths(remaining_paths), "paths")
                stride = 2 * stride


def _count_joined_paths(paths: DataFrame) -> float:
    endpoints = paths.select(
        posexplode(array("source", "node")).alias("is_arrival", "end")
    )
    in_degree = F.sum("is_arrival").cast("double")
    path_counts = endpoints.groupBy("end").agg(
        (in_degree * (F.count("*") - in_degree)).alias("n")
    )
    return path_counts.agg(F.sum("n")).first()[0] or 0


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend all shortest paths up to a given length to those up to twice that length."""
    joined_df = paths.toDF("source", "via", "there").join(
        paths.toDF("via", "node", "further"), "via"
    )
    extended_paths = joined_df.select("source", "node", col("there") + col("further"))
    return (
        paths.union(extended_paths)
        .groupBy("source", "node")
        .agg(F.min("length").alias("length"))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node; `root` is its component's smallest node.

    `edges` is an undirected, two-column edge list. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count
    never grows, and a chain of n nodes takes about log n iterations.
    """
    endpoint_cols = edges.columns
    star_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        star_edges = materialize(
            star_edges.filter(col("node") != col("root")).distinct(), "components"
        )
        if _is_star_forest(star_edges):
            return star_edges
        star_edges = _small_star(_large_star(star_edges))


def _min_neighbor(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of its neighborhood."""
    min_neighbors = _min_neighbor(edges).withColumnRenamed("node", "root")
    joined_df = null_safe_join(edges, min_neighbors, ["root"], "left")
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined_df = null_safe_join(edges, _min_neighbor(edges), ["node"])
    return joined_df.select(explode(array("node", "root")), "smallest").toDF(
        "node", "root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()
