"""Replay stored rows through a file source, to run a streaming job over recorded traffic."""

import uuid
from collections.abc import Callable
from posixpath import dirname

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.scratch import ScratchDir
from tidemill.sources.envelopes import stream_envelopes
from tidemill.sources.locations import Location
from tidemill.workers import distribute_package

DEFAULT_NUM_BATCHES = 3

_LANDING_DIR = "landing"
_LINES_PER_TASK = 100_000

# Match names that Spark reads as plain text files: not hidden, not a path and not compressed.
_SPECIAL_SUFFIXES = "gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_"
_SAFE_FILE_NAME_PATTERN = rf"\A(?!.*\.(?i:{_SPECIAL_SUFFIXES})\z)[A-Za-z0-9][\w.-]*\z"


class Replay:
    """Staged input batches, and the ``stream`` that reads them from the landing directory."""

    def __init__(
        self, scratch: ScratchDir, staging_dir: Location, stream: DataFrame
    ) -> None:
        self._scratch = scratch
        self._waiting = staging_dir
        self.stream = stream

    def play(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Run the query created by ``start_query`` over all batches, restarting it once.

        Each batch moves to the landing directory after the previous one has been processed. The
        last one moves while the query is stopped. The input files are deleted afterwards.
        """
        batch_names = _list_visible_names(self._waiting)
        self._run(start_query, while_running=batch_names[:-1])
        for batch_name in batch_names[-1:]:
            self._land(batch_name)
        self._run(start_query, while_running=[])
        self._scratch.remove(self._scratch.location)

    def _run(
        self,
        start_query: Callable[[DataFrame], StreamingQuery],
        while_running: list[str],
    ) -> None:
        query = start_query(self.stream)
        try:
            query.processAllAvailable()
            for batch_name in while_running:
                self._land(batch_name)
                query.processAllAvailable()
        finally:
            query.stop()

    def _land(self, batch_name: str) -> None:
        (self._waiting / batch_name).move_to(self._scratch / _LANDING_DIR / batch_name)


def assign_batch_number(
    df: DataFrame, arrival_col: Column | str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return a zero-based batch number that splits ``df`` about evenly by arrival time."""
    arrival_micros = F.unix_micros(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
    )
    return sum(
        (F.when(arrival_micros > bound, 1).otherwise(0) for bound in upper_bounds[:-1]),
        F.lit(0),
    )


def replay_rows(
    df: DataFrame,
    arrival_col: Column | str,
    scratch: ScratchDir,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Replay:
    """Stage ``df`` for replay as Parquet batches, ordered by the ``arrival_col`` timestamp."""
    batch_number = assign_batch_number(df, arrival_col, num_batches)
    staging_dir = scratch / "waiting"
    landing_dir = scratch / _LANDING_DIR
    batched_df = df.withColumn("delivery", F.lpad(batch_number.cast("string"), 6, "0"))
    batched_df.write.partitionBy("delivery").parquet(staging_dir.path)
    landing_dir.make_folder()
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "recursiveFileLookup", True
    )
    return Replay(scratch, staging_dir, reader.parquet(landing_dir.path))


def replay_files(
    lines_df: DataFrame, scratch: ScratchDir, num_batches: int = DEFAULT_NUM_BATCHES
) -> Replay:
    """Stage ``lines_df`` for replay as envelope files, distributed across batches."""
    landing_dir = scratch / _LANDING_DIR
    landing_dir.make_folder()
    stream = decode_file_names(
        stream_envelopes(lines_df.sparkSession, landing_dir.path)
    )
    return Replay(scratch, write_line_files(lines_df, scratch, num_batches), stream)


def write_line_files(
    lines_df: DataFrame, scratch: ScratchDir, num_buckets: int = 1
) -> Location:
    """Write ``line_text`` per ``file_name`` in ``line_no`` order and return the output directory.

    Files are hashed by name into ``num_buckets`` subdirectories. Very long files are split into
    chunks with the same name, so that no single task writes the whole file. Unsafe file names are
    hex-encoded; use :func:`decode_file_names` to restore them.
    """
    name = F.col("file_name")
    relative_path = F.concat_ws(
        "/",
        F.pmod(F.hash(name), F.lit(num_buckets)),
        F.floor(F.col("line_no") / _LINES_PER_TASK),
        F.when(name.rlike(_SAFE_FILE_NAME_PATTERN), name).otherwise(
            F.concat(F.lit("~"), F.hex(name))
        ),
    )
    distribute_package(lines_df.sparkSession)
    output_dir = scratch / "files"
    output_dir.make_folder()
    output_uri = output_dir.qualified_uri
    by_file = lines_df.select(
        relative_path.alias("place"), "line_no", "line_text"
    ).groupBy("place")
    written_df = by_file.applyInArrow(
        lambda lines: _write_file(lines, output_uri), "place string"
    )
    written_df.write.format("noop").save(mode="append")
    return output_dir


def _write_file(lines: pa.Table, output_uri: str) -> pa.Table:
    """Write to a hidden temporary file and then rename it, so that task retries are safe."""
    file_system, output_dir = FileSystem.from_uri(output_uri)
    target_path = f"{output_dir}/{lines['place'][0]}"
    temp_path = f"{dirname(target_path)}/.{uuid.uuid4().hex}"
    texts = lines.sort_by("line_no")["line_text"].combine_chunks()
    content = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "\n")[0]
    file_system.create_dir(dirname(target_path))
    with file_system.open_output_stream(temp_path) as file:
        file.write(content.as_buffer())
        file.write(b"\n")
    file_system.move(temp_path, target_path)
    return lines.select(["place"])[:1]


def decode_file_names(df: DataFrame) -> DataFrame:
    """Decode the ``file_name`` values encoded by :func:`write_line_files`."""
    name = F.col("file_name")
    decoded = F.unhex(F.substr(name, F.lit(2))).cast("string")
    return df.withColumn(
        "file_name", F.when(name.startswith("~"), decoded).otherwise(name)
    )


def _list_visible_names(directory: Location) -> list[str]:
    return [name for name in directory.names() if not name.startswith(("_", "."))]
