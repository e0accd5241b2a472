"""Tests that every query runs on empty tables, as it must in a new deployment."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq

from tidemill.plans.catalog import all_queries


def test_every_query_runs_on_empty_tables(spark, data_dir, tmp_path):
    for sample_path in Path(data_dir).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(sample_path).empty_table(), tmp_path / sample_path.name
        )

    queries = all_queries()
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, str(tmp_path)).collect(), queries.values()
        )
        row_counts = {name: len(rows) for name, rows in zip(queries, results) if rows}

    global_aggregate_row_counts = dict.fromkeys(
        ["kpi_events", "kpi_anomalies", "active_device_count"], 1
    )
    assert row_counts == global_aggregate_row_counts | {"dashboard_refresh": 10}
