"""Analysis of failure propagation between services, based on shared requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import MINUTE, floor_timestamp
from tidemill.operators.graphs import connected_components, page_rank
from tidemill.operators.ordered import with_previous
from tidemill.operators.selection import filter_event_types, filter_not_null
from tidemill.operators.services import is_error, select_request_logs
from tidemill.operators.skew import HOT_KEY_ROWS, join_group_aggregates
from tidemill.schemas import LOG
from tidemill.scratch import materialize


def cluster_failures(facts: DataFrame) -> DataFrame:
    """Cluster the (service, minute) pairs that logged errors into outages.

    An outage is a connected component of service-minutes linked by shared failed requests,
    identified by its minimum (minute, service). Each request links its nodes to its minimum node,
    which gives the same components as linking all pairs.
    """
    node = F.struct(
        floor_timestamp("event_time", MINUTE).alias("minute"), "service"
    ).alias("node")
    errors = filter_not_null(filter_event_types(facts, LOG), "service").filter(
        is_error()
    )
    error_counts = materialize(
        errors.groupBy(node, "request_id").agg(F.count("*").alias("errors"))
    )

    request_nodes = error_counts.filter(F.col("request_id") != "")
    min_nodes = request_nodes.groupBy("request_id").agg(F.min("node").alias("target"))
    edges = join_group_aggregates(
        request_nodes, min_nodes, ["request_id"]
    ).withColumnRenamed("node", "source")

    nodes = (
        error_counts.groupBy("node")
        .agg(F.sum("errors").alias("errors"))
        .join(connected_components(edges), "node", "left")
        .select("node.*", "errors", F.coalesce("component", "node").alias("cluster"))
    )
    cluster_sizes = nodes.groupBy("cluster").agg(
        F.count("*").alias("cluster_nodes"),
        F.count_distinct("service").alias("cluster_services"),
    )
    return join_group_aggregates(nodes, cluster_sizes, ["cluster"]).select(
        "service",
        "minute",
        "errors",
        F.col("cluster.minute").alias("cluster_minute"),
        F.col("cluster.service").alias("cluster_service"),
        "cluster_nodes",
        "cluster_services",
    )


def rank_faults(
    facts: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Rank services as likely root causes, using PageRank over failed calls from caller to callee.

    A failed call is a failed hop of a request whose previous hop was in another service.
    """
    logs = select_request_logs(facts)
    hops = logs.groupBy("request_id", "event_time", "service").agg(
        F.max("failed").alias("failed")
    )
    transitions = with_previous(
        hops, "request_id", "event_time", "service", hot_key_rows, ["service"]
    )

    # Hops that are not failed calls get a null caller, which keeps every service in the result.
    caller = F.when(
        F.col("failed") & (F.col("previous") != F.col("service")), F.col("previous")
    )
    calls = materialize(
        transitions.groupBy(
            caller.alias("source"), F.col("service").alias("target")
        ).agg(F.count(caller).alias("weight"))
    )
    edges = filter_not_null(calls, "source")
    incoming = calls.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("failed_calls_in")
    )
    outgoing = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("failed_calls_out")
    )
    return (
        incoming.join(outgoing, "node", "left")
        .fillna({"failed_calls_out": 0})
        .join(page_rank(incoming, edges, iterations, damping), "node")
        .withColumnRenamed("node", "service")
    )
