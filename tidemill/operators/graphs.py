"""Graph algorithms as iterated joins, with intermediate results in the shared folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.skew import join_group_aggregates
from tidemill.scratch import IterationStore, materialize

_STEPS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``source``-``target`` edges to its ``component``.

    A component is named by its least node, which gets no row itself. This is the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
    adds edges, and a chain of n nodes takes about log n passes instead of n.
    """
    generations = IterationStore(edges.sparkSession)
    links = generations.advance(
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(links):
        links = generations.advance(_small_star(_large_star(links)))
    return links.toDF("node", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """The ``score`` of each ``node`` after exactly ``iterations`` steps of weighted PageRank.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. Scores start equal. In each
    step, what travels along no edge, by damping or for lack of one, is spread evenly again.

    That remainder is a global sum, which would cost a job per step. But every even spread goes on
    exactly as the first one did. So only the first is followed, keeping where its mass is after
    each number of steps, and the scores are a weighted sum of those.
    """
    nodes = materialize(nodes.select("node"))
    size = max(1, nodes.count())
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    onward = join_group_aggregates(edges, totals, ["source"]).select(
        "source", "target", damping * F.col("weight") / F.col("total"), F.lit(1)
    )
    staying = nodes.select("node", "node", F.lit(1.0), F.lit(0))
    moves = materialize(
        onward.union(staying).toDF("node", "target", "share", "advance")
    )

    # Mass that has just moved is live: it moves on, and also stays as the record of its step.
    arrival = [
        F.expr(e)
        for e in ("target AS node", "steps + advance AS steps", "advance AS live")
    ]
    walks = nodes.withColumns(
        {"steps": F.lit(0), "live": F.lit(1), "mass": F.lit(1 / size)}
    )
    for step in range(1, iterations + 1):
        moved = walks.join(moves, "node").filter("advance <= live")
        walks = moved.groupBy(*arrival).agg(F.expr("sum(mass * share) AS mass"))
        if step % _STEPS_PER_PLAN == 0 or step == iterations:
            walks = materialize(walks)

    left_after = dict(walks.groupBy("steps").sum("mass").collect())
    spreads: list[float] = []
    for _ in range(iterations + 1):
        under_way = sum(
            part * left_after.get(age, 0) for age, part in enumerate(spreads, 1)
        )
        spreads.insert(0, 1 - under_way)
    score = F.sum(F.col("mass") * F.lit(list(map(float, spreads)))[F.col("steps")])
    return walks.groupBy("node").agg(score.alias("score"))


def _get_min_neighbors(links: DataFrame, name: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(name)).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's greater neighbors to the least of its neighborhood."""
    joined = join_group_aggregates(
        links, _get_min_neighbors(links, "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbors to the least of them."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = join_group_aggregates(links, _get_min_neighbors(links, "high"), ["high"])
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node that has a lesser neighbor has no other neighbor."""
    ends = links.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
