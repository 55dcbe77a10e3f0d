"""Connected components of the bipartite user-movie graph, in which each rating is an edge.

Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node is merged into the
locally reachable node with the lowest hash, and the graph is rebuilt from the resulting groups.
Each iteration removes a constant fraction of the non-isolated nodes in expectation, so even a long
chain needs only a logarithmic number of iterations. Adjacency lists are never built, so a
high-degree node costs no more than its edges.

Locally reachable means connected within one slice of the edges, not just adjacent. This contracts
whole subgraphs before each shuffle and eliminates most iterations.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.skew import Lookup, attach
from halfstar.runtime.scratch import stage

COUNT_COLUMNS = ("n_user", "n_movie", "n_rating")
# Maximum number of Arrow batches of edges that a task holds in memory at once.
BATCHES_PER_SLICE = 50


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Count users, movies and ratings per component. `component_id` is its lowest movie id."""
    # Merge each user into one of their movies first, so the graph contains only movies.
    min_movie_per_user = ratings.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    user_to_node = Lookup.computed(min_movie_per_user, "user_id")
    edges = normalize_edges(user_to_node.join(ratings), "node", "movie_id")
    users = user_to_node.rows.select("node", F.lit(1).alias("n_user"))
    movies = ratings.groupBy(F.col("movie_id").alias("node")).agg(
        F.lit(1).alias("n_movie"), F.count("*").alias("n_rating")
    )
    members = movies.unionByName(users, allowMissingColumns=True)
    nodes = _merge(members.withColumn("component_id", F.col("node")), F.col("node"))
    seeds = count()
    while not edges.isEmpty():
        groups = choose_groups(edges, next(seeds))
        edges = contract_edges(edges, groups)
        nodes = _merge(
            nodes.join(groups.rows, "node", "left"), F.coalesce("group", "node")
        )
    return nodes.drop("node")


def choose_groups(edges: DataFrame, seed: int) -> Lookup:
    """Map each `node` in `edges` to a `group`: the locally reachable node with the lowest hash."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edge_slice in batched(batches, BATCHES_PER_SLICE):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(edge_slice)
            )
            hashes, first_indices, endpoints = np.unique(
                np.r_[hash_a, hash_b], True, True
            )
            nodes = np.r_[a, b][first_indices]
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes, "group": nodes[root], "hash": hashes[root]}
            )

    hashed = edges.select(
        "a", "b", *(F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    )
    candidates = hashed.mapInArrow(
        find_local_roots, "node BIGINT, group BIGINT, hash BIGINT"
    )
    assignments = candidates.groupBy("node").agg(
        F.min_by("group", "hash").alias("group")
    )
    return Lookup.computed(assignments, "node")


def contract_edges(edges: DataFrame, groups: Lookup) -> DataFrame:
    """Map endpoints to their groups from `choose_groups` and return the edges between groups."""
    lookups = [groups.renamed({"node": end, "group": f"group_{end}"}) for end in "ab"]
    return normalize_edges(attach(edges, *lookups), "group_a", "group_b")


def normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return edges as (a, b) with a < b, dropping duplicates and self-loops."""
    ordered = edges.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    return stage(ordered.where("a < b").distinct())


def _merge(nodes: DataFrame, group_key: Column) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    merged = nodes.groupBy(group_key).agg(F.min("component_id"), *totals)
    return merged.toDF("node", "component_id", *COUNT_COLUMNS)
