"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from orderloom.operators.frames import explode_records
from orderloom.operators.joins import Lookup, enrich
from orderloom.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`, given a two-column undirected edge list.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
    Rehashing each time shrinks a component by a constant factor regardless of its shape, so a chain of
    n nodes takes about log n iterations, and the edge count never increases.
    """
    edges = materialize(edges.toDF("a", "b"))
    merge_history = []
    for iteration in count():
        representatives = materialize(_find_representatives(edges, iteration))
        merge_history.append(representatives)
        edges = materialize(_contract_edges(edges, representatives))
        if edges.isEmpty():
            break

    # Later iterations have fewer nodes, so propagate labels backwards from the last one.
    labels = merge_history.pop().toDF("node", "component")
    while merge_history:
        labelled = enrich(
            merge_history.pop(),
            Lookup(labels.toDF("leader", "component"), "leader"),
            spread_by="node",
        )
        labels = materialize(
            labelled.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _find_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    hashed_a, hashed_b = (
        struct(
            xxhash64(lit(iteration), endpoint).alias("hash"),
            col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    endpoints = edges.select(
        explode_records({"node": col("a")}, {"node": col("b")}),
        least(hashed_a, hashed_b).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    relabelled_edges = enrich(
        edges.withColumn("edge", xxhash64("a", "b")),
        Lookup(representatives.toDF("a", "new_a"), "a"),
        Lookup(representatives.toDF("b", "new_b"), "b"),
        spread_by="edge",
    )
    return (
        relabelled_edges.filter("new_a != new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
