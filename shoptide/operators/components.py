"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.operators.skew import salted_lookup
from shoptide.storage import materialize


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader; nodes without one are unchanged."""
    lookup = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = salted_lookup(df, lookup, [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _elect_leaders(edges: DataFrame) -> DataFrame:
    """Assign each node a leader: the node with the lowest hash among itself and its neighbours."""
    ranks = [
        F.struct(F.xxhash64(end).alias("rank"), F.col(end).alias("node"))
        for end in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranks).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, a representative node.

    Each iteration merges nodes into their leader's leader and keeps only the edges between
    different leaders. Ranking by hash shrinks even a chain of consecutive ids by a constant factor,
    so the number of iterations is logarithmic and each processes fewer edges than the last. Leader
    election is an aggregation and relabelling is a salted lookup, so no single task receives all
    the edges of a high-degree node.
    """
    leader_history = []
    while not leader_history or not edges.isEmpty():
        elected = materialize(_elect_leaders(edges), "leaders")
        leaders = materialize(_relabel(elected, "leader", elected), "leaders")
        leader_history.append(leaders)
        contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders).filter(
            "a != b"
        )
        undirected = contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        edges = materialize(undirected.distinct(), "edges")

    components = leader_history.pop()
    for leaders in reversed(leader_history):
        components = _relabel(leaders, "leader", components)
    return components.withColumnRenamed("leader", "component")
