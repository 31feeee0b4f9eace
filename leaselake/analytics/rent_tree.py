"""Segment tree that turns the rent range join between searches and listings into an equi-join.

The search bounds split rents into intervals, which form the leaves of a binary tree with heap-style
node numbering. A listing belongs to its leaf and all of that leaf's ancestors, and any rent range
is the disjoint union of at most two nodes per level. Listings can therefore be pre-aggregated once
per node, so searches are never joined to individual listings.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    when,
)

# Listings with a null rent match every range, so they get a dedicated node outside the tree.
UNPRICED_NODE = 0

# Bounds are whole dollars, so rents are bucketed: 2r for exactly r, 2r + 1 between r and r + 1.
_RENT_BUCKET_SQL = "CAST(floor(unit_price) + ceil(unit_price) AS BIGINT)"
_RANGE_START_SQL = "2L * min_rent"
_RANGE_END_EXCLUSIVE_SQL = "2L * max_rent + 1"


class RentTree:
    """Segment tree built from the `min_rent` and `max_rent` bounds of a searches DataFrame.

    Search forms offer few distinct bounds, so the tree is usually shallow. Above `max_edges`
    distinct bounds, every rent bucket between the lowest and highest gets its own leaf, which gives
    the same results with a deeper tree.
    """

    def __init__(self, searches: DataFrame, max_edges: int = 65_535):
        bounds = searches.selectExpr(
            f"explode(array({_RANGE_START_SQL}, {_RANGE_END_EXCLUSIVE_SQL}))"
        )
        edges = bounds.toDF("edge").dropna().distinct()
        sorted_edges = sorted(edge for (edge,) in edges.take(max_edges + 1))
        if len(sorted_edges) > max_edges:
            min_edge, max_edge = edges.agg(F.min("edge"), F.max("edge")).first()
            sorted_edges = range(min_edge, max_edge + 1)
        self.edges: Sequence[int] = sorted_edges
        self.height = len(sorted_edges).bit_length()
        self.first_leaf = 1 << self.height

    def with_leaf(self, listings: DataFrame) -> DataFrame:
        """Add the `leaf` node for each listing's `unit_price`."""
        return self._with_leaf_of(listings, _RENT_BUCKET_SQL, "leaf", UNPRICED_NODE)

    def with_nodes_above(self, leaves: DataFrame) -> DataFrame:
        """Explode each row into one row per `node` on the path from its `leaf` to the root."""
        ancestors = (f"shiftright(leaf, {level})" for level in range(self.height + 1))
        return leaves.withColumn(
            "node", expr(f"explode(array_distinct(array({', '.join(ancestors)})))")
        )

    def with_covering_nodes(self, searches: DataFrame) -> DataFrame:
        """Explode each search into one row per `node` covering its range, from `low_leaf` up."""
        bounded = self._with_leaf_of(
            searches, _RANGE_START_SQL, "low_leaf", self.first_leaf
        )
        bounded = self._with_leaf_of(
            bounded, _RANGE_END_EXCLUSIVE_SQL, "end_leaf", 2 * self.first_leaf
        )
        # At each level, the nodes in [low, end) lie fully inside the range. A boundary node is
        # included only if its sibling is not also inside.
        boundary_nodes_sql = f"""
            transform(
                transform(sequence(0, {self.height}), level -> struct(
                    shiftright(low_leaf - 1, level) + 1 AS low, shiftright(end_leaf, level) AS end
                )),
                inside -> array(
                    if(inside.low < inside.end AND (inside.low & 1) = 1, inside.low, NULL),
                    if(inside.low < inside.end AND (inside.end & 1) = 1, inside.end - 1, NULL)
                )
            )"""
        nodes = array_append(
            array_compact(flatten(expr(boundary_nodes_sql))), UNPRICED_NODE
        )
        return bounded.withColumn("node", explode(nodes)).drop("end_leaf")

    def _with_leaf_of(
        self, df: DataFrame, bucket: str, output_col: str, null_leaf: int
    ) -> DataFrame:
        """Add the leaf for a rent bucket: `first_leaf` plus the number of edges at or below it."""
        df = df.withColumns({"_step": expr(bucket), output_col: lit(0)})
        bucket = col("_step")
        leaf_offset = col(output_col)
        if isinstance(self.edges, range):
            uncapped_offset = greatest(bucket - (self.edges.start - 1), lit(0))
            leaf_offset = least(uncapped_offset, lit(len(self.edges)))
        else:
            edges = from_json(lit(json.dumps(self.edges)), "array<bigint>")
            for level in reversed(range(self.height)):
                next_offset = leaf_offset + (1 << level)
                should_advance = get(edges, next_offset - 1) <= bucket
                df = df.withColumn(
                    output_col, when(should_advance, next_offset).otherwise(leaf_offset)
                )
        leaf = when(bucket.isNull(), null_leaf).otherwise(
            leaf_offset.cast("bigint") + self.first_leaf
        )
        return df.withColumn(output_col, leaf).drop("_step")
