"""Tests for outage clustering and fault ranking against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.support import (
    assert_same_rows,
    noon_plus,
    make_facts_df,
    log_fact,
    collect_dicts,
    values,
)
from tidemill.functions.times import MINUTE, floor_datetime
from tidemill.operators.graphs import connected_components
from tidemill.operators.outages import cluster_failures, rank_faults
from tidemill.plans import inputs
from tidemill.plans.services import failure_clusters, service_fault_rank
from tidemill.schemas import LOG


def expected_clusters(logs):
    error_counts = Counter()
    nodes_by_request = defaultdict(set)
    for row in logs:
        if row["log_level"] == "ERROR" and row["service"] is not None:
            node = floor_datetime(row["event_time"], MINUTE), row["service"]
            error_counts[node] += 1
            if row["request_id"]:
                nodes_by_request[row["request_id"]].add(node)
    clusters = {node: {node} for node in error_counts}
    for nodes in nodes_by_request.values():
        merged = set().union(*(clusters[node] for node in nodes))
        clusters.update(dict.fromkeys(merged, merged))
    return [
        {
            "service": service,
            "minute": minute,
            "errors": error_counts[minute, service],
            "cluster_minute": min(cluster)[0],
            "cluster_service": min(cluster)[1],
            "cluster_nodes": len(cluster),
            "cluster_services": len({name for _, name in cluster}),
        }
        for (minute, service), cluster in clusters.items()
    ]


def expected_ranks(logs):
    hop_has_error = defaultdict(bool)
    for row in logs:
        if row["request_id"]:
            service = "unknown" if row["service"] is None else row["service"]
            hop_has_error[row["request_id"], row["event_time"], service] |= (
                row["log_level"] == "ERROR"
            )
    edge_weights = Counter(
        (caller[2], callee[2])
        for caller, callee in pairwise(sorted(hop_has_error))
        if caller[0] == callee[0] and caller[2] != callee[2] and hop_has_error[callee]
    )
    services = {service for _, _, service in hop_has_error}
    out_weights = {
        name: sum(edge_weights[name, target] for target in services)
        for name in services
    }
    scores = dict.fromkeys(services, 1 / len(services))
    for _ in range(20):
        scores = {
            target: 0.15 / len(services)
            + 0.85
            * sum(
                scores[s]
                * (
                    edge_weights[s, target] / out_weights[s]
                    if out_weights[s]
                    else 1 / len(services)
                )
                for s in services
            )
            for target in services
        }
    return [
        {
            "service": name,
            "failed_calls_in": sum(edge_weights[source, name] for source in services),
            "failed_calls_out": out_weights[name],
            "score": scores[name],
        }
        for name in services
    ]


@pytest.fixture(scope="module")
def odd_logs():
    rng = random.Random(5)
    return [
        log_fact(
            noon_plus(seconds=20 * rng.randint(0, 90)),
            rng.choice(["a", "b", "c", "é", "", None]),
            rng.choice(["ERROR", "ERROR", "INFO", None]),
            request_id=rng.choice([None, "", *["shared"] * 9, *map(str, range(60))]),
        )
        for _ in range(250)
    ] * 2


@pytest.fixture(scope="module")
def sample_logs(spark, data_dir):
    return collect_dicts(inputs.facts(spark, data_dir).filter(f"event_type = '{LOG}'"))


def test_connected_components_handles_long_and_shuffled_chains(spark):
    shuffled_chain = random.Random(6).sample(range(200), 200)
    long_chain = range(1_000, 11_000)
    edges = [
        *pairwise(shuffled_chain),
        *pairwise(long_chain),
        (1_001, 1_000),
        (600, 600),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1_000) for node in long_chain[1:]
    ]
    assert values(components_df, "node", "component") == expected


def test_failure_clusters_match_reference_on_edge_cases(spark, odd_logs):
    assert_same_rows(
        cluster_failures(make_facts_df(spark, odd_logs)), expected_clusters(odd_logs)
    )


def test_failure_clusters_match_reference_on_sample_data(spark, data_dir, sample_logs):
    assert_same_rows(failure_clusters(spark, data_dir), expected_clusters(sample_logs))


def test_fault_ranks_match_reference_on_edge_cases_with_hot_key(spark, odd_logs):
    ranks_df = rank_faults(make_facts_df(spark, odd_logs), hot_key_rows=20)
    assert_same_rows(ranks_df, expected_ranks(odd_logs))


def test_fault_ranks_match_reference_on_sample_data(spark, data_dir, sample_logs):
    assert_same_rows(service_fault_rank(spark, data_dir), expected_ranks(sample_logs))
