"""Per-run scratch directories and intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemill.session import is_single_machine, setting
from tidemill.sources.locations import Location

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> Location:
    """Return the directory all executors share for intermediate data: ``spark.checkpoint.dir``.

    Falls back to a temporary directory in local mode. It must be configured on a cluster.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = f"file:{tempfile.mkdtemp(prefix='tidemill-')}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Location(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating their lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_cache(rows: DataFrame) -> None:
    """Populate the cache of a :func:`cached` DataFrame before concurrent actions use it.

    Executors don't wait for one another's in-progress blocks, so each action would recompute them.
    """
    rows.select().write.format("noop").save(mode="append")


class ScratchDir:
    """A new, uniquely named directory that restricts deletion to its own contents."""

    def __init__(self, parent: Location, label: str) -> None:
        self.location = parent / f"{label}-{uuid.uuid4().hex}"
        self.location.make_folder()

    def __truediv__(self, name: str) -> Location:
        return self.location / name

    def remove(self, target: Location) -> None:
        """Recursively delete ``target``, which must be this directory or a path inside it."""
        is_inside = f"{target.path}/".startswith(f"{self.location.path}/")
        if not is_inside or ".." in target.path.removeprefix(self.location.path).split(
            "/"
        ):
            raise ValueError(f"{target.path} was not made by this run")
        target.file_system.delete(target.hadoop_path, True)


def create_scratch_dir(spark: SparkSession, label: str) -> ScratchDir:
    """Create a scratch directory under the shared directory."""
    return ScratchDir(shared_folder(spark), label)


def materialize_to_scratch(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table in the shared directory and read them back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size.
    Upstream shuffle files are cleaned up immediately, since nothing will be recomputed from them.
    """
    return _write_and_reread(
        rows, _create_result_dir(rows.sparkSession, label) / "rows"
    )


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete the scratch tables and iteration stores this thread created in the block.

    Results needed after the block must be written elsewhere, such as to a store created earlier.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


class IterationStore:
    """Stores each result of an iterative computation as a table in the shared directory.

    Checkpoints are unsuitable because they retain their plan's size estimate. Every self-join
    squares that estimate, until computing it takes longer than running the query.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._scratch = _create_result_dir(spark, "iteration")
        self._count = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back, deleting the previous iteration's result."""
        previous_dir, current_dir = (
            self._scratch / str(self._count + offset) for offset in (0, 1)
        )
        materialized_df = _write_and_reread(rows, current_dir)
        self._scratch.remove(previous_dir)
        self._count += 1
        return materialized_df


def _create_result_dir(spark: SparkSession, label: str) -> ScratchDir:
    scratch_dir = create_scratch_dir(spark, label)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(scratch_dir.remove, scratch_dir.location)
    return scratch_dir


def _write_and_reread(rows: DataFrame, target: Location) -> DataFrame:
    spark = rows.sparkSession
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(target.path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(target.path)
