"""Graph algorithms that handle paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, so losing an executor only requires rerunning its own tasks.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lossbook.storage import scratch_path

_EDGES = "a long, b long"
_LABELS = "node long, component long"
# Number of label propagation steps between checkpoints, to keep the query plan small.
_CHECKPOINT_INTERVAL = 12


def find_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each node's terminal `target` and `depth` in hops, given one (node, target) edge per node.

    Both are null for a path that leads into a cycle. Uses pointer jumping: each iteration replaces a pointer
    with its target's pointer, doubling the distance covered. Finite paths occur at every length up to the
    maximum, so if an iteration resolves no path, all remaining paths lead into cycles.
    """
    spark = edges_df.sparkSession
    scratch_dir = scratch_path(spark, "walks")
    is_resolved = col("ended")
    paths_df = edges_df.select(
        "node", "target", lit(1).cast("long").alias("depth"), lit(False).alias("ended")
    )
    unresolved_count = None
    for iteration in count():
        next_hop_df = paths_df.select(
            col("node").alias("target"),
            struct("target", "depth", "ended").alias("onward"),
        )
        extended_df = (
            paths_df.filter(~is_resolved)
            .join(next_hop_df, "target", "left")
            .select(
                "node",
                coalesce("onward.target", "target").alias("target"),
                (col("depth") + zeroifnull("onward.depth")).alias("depth"),
                coalesce("onward.ended", lit(True)).alias("ended"),
            )
        )
        paths_df.filter(is_resolved).unionByName(extended_df).write.parquet(
            f"{scratch_dir}/{iteration}"
        )
        paths_df = spark.read.schema(paths_df.schema).parquet(
            f"{scratch_dir}/{iteration}"
        )
        previous_count = unresolved_count
        unresolved_count = paths_df.filter(~is_resolved).count()
        if unresolved_count in (0, previous_count):
            return paths_df.select(
                "node",
                *(
                    when(is_resolved, col(name)).alias(name)
                    for name in ("target", "depth")
                ),
            )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the undirected bigint edges (a, b) with a representative node of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    lowest-ranked node among itself and its neighbours. With random ranks the graph shrinks by a constant factor
    regardless of topology, and the edges of high-degree nodes are only aggregated or joined, never collected.
    """
    spark = edges_df.sparkSession
    scratch_dir = scratch_path(spark, "components")
    a, b = col("a"), col("b")
    mappings: list[DataFrame] = []
    for iteration in count():
        distinct_edges_df = (
            edges_df.filter(a != b)
            .select(least(a, b).alias("a"), greatest(a, b).alias("b"))
            .distinct()
        )
        distinct_edges_df.write.parquet(f"{scratch_dir}/edges-{iteration}")
        edges_df = spark.read.schema(_EDGES).parquet(f"{scratch_dir}/edges-{iteration}")
        if edges_df.isEmpty():
            break

        lower_ranked = when(_rank(a, iteration) < _rank(b, iteration), a).otherwise(b)
        endpoints_df = edges_df.select(
            explode(array(a, b)).alias("node"), lower_ranked.alias("lower")
        )
        mapping_df = endpoints_df.groupBy("node").agg(
            min_by("lower", _rank(col("lower"), iteration)).alias("component")
        )
        mapping_df.write.parquet(f"{scratch_dir}/merges-{iteration}")
        mapping_df = spark.read.schema(_LABELS).parquet(
            f"{scratch_dir}/merges-{iteration}"
        )
        mappings.append(mapping_df)
        edges_df = (
            edges_df.join(mapping_df.toDF("a", "new_a"), "a")
            .join(mapping_df.toDF("b", "new_b"), "b")
            .select(col("new_a").alias("a"), col("new_b").alias("b"))
        )

    # Propagate labels from the last iteration, which has the smallest graph, back to the first.
    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for step, mapping_df in enumerate(reversed(mappings), 1):
        joined_df = mapping_df.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            labels_df.write.parquet(f"{scratch_dir}/labels-{step}")
            labels_df = spark.read.schema(_LABELS).parquet(
                f"{scratch_dir}/labels-{step}"
            )
    return labels_df


def _rank(node: Column, iteration: int) -> Column:
    """Return a unique rank, initially the node ID. Ranks last two iterations, enough to contract any star graph."""
    return node if iteration < 2 else xxhash64(lit(iteration // 2), node)
