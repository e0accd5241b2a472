"""Test harness for running a streaming job one batch at a time."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import make_df
from tidemill.sources.batches import BatchCommitLog
from tidemill.streaming.progress import StreamConfig


class StreamHarness:
    """Restart a streaming job for each input batch and run it until all available data is processed."""

    def __init__(self, warehouse, base_dir, job, table_name, schema):
        self.warehouse = warehouse
        self.job = job
        self.schema = schema
        self.data_dir = base_dir / "input"
        self.landing = self.data_dir / f"{table_name}.parquet"
        self.progress = StreamConfig(str(base_dir / "progress"))
        self.spark = warehouse.location.spark

    def deliver(self, batch):
        if not isinstance(batch, DataFrame):
            batch = make_df(self.spark, self.schema, batch)
        batch.coalesce(2).write.parquet(str(self.landing), "append")
        return self.resume()

    def resume(self):
        stream_df = self.spark.readStream.schema(self.schema).parquet(str(self.landing))
        query = self.job(stream_df, self.warehouse, self.progress)
        query.awaitTermination()
        return query

    def deliver_and_die(self, batch, owner=BatchCommitLog, method="finish"):
        """Deliver a batch and crash at ``method``, by default between the write and the commit."""

        def inject_failure(*_args, **_kwargs):
            raise RuntimeError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(owner, method, inject_failure)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                self.deliver(batch)
