"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A dataset is a folder of shards and an index. Each shard holds a range of documents, concatenated in
ascending id order and split into sequences. Each row of a shard is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary.
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a shard.
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and their end offsets.

The index is a Parquet table with one row per shard. It is written last and acts as the manifest,
so orphan files from failed or retried tasks are ignored.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from tidemill.llm.blocks import estimate_num_blocks
from tidemill.llm.tokens import ID_TYPE, Vocabulary, sanitize_text, split_large_batches
from tidemill.llm.words import text_or_empty
from tidemill.scratch import materialize_to_scratch
from tidemill.sources.locations import Location
from tidemill.workers import distribute_package

SEQUENCE_TOKENS = 2_048
SHARD_BYTES = 64 << 20
INDEX = "index"

_SHARDS = (
    "first_doc_id long, file string, n_documents long, n_tokens long, "
    "batch_offsets array<long>, batch_rows array<long>"
)
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text, append the end id, and write to ``path`` in ascending document id order.

    The folder must be new or empty, on a file system accessible to both Spark and PyArrow. One
    shard is written for roughly every ``shard_bytes`` of text, with at least one per core.

    A null or empty text encodes to just the end id. Null ids sort first. Rows with duplicate ids
    are all written, ordered by text. A long text spans multiple sequences. Other columns are
    ignored, and empty input produces an index with no shards.
    """
    folder = Location(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    uri = folder.qualified_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            split_batches = split_large_batches(chain([first_batch], batches))
            entry = _write_shard(split_batches, vocabulary, uri, sequence_tokens)
            yield pa.record_batch({"first_doc_id": first_batch["doc_id"][:1]} | entry)

    texts = docs.select(F.col(id_column).cast("long"), sanitize_text(text_column))
    num_shards = estimate_num_blocks(docs, text_or_empty(text_column), shard_bytes)
    partitioned_docs = texts.toDF("doc_id", "text").repartitionByRange(
        num_shards, "doc_id"
    )
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
    shards = materialize_to_scratch(
        sorted_docs.mapInArrow(write_partition, _SHARDS), "shards"
    )
    # An unpartitioned window is safe here: there is only one small row per shard.
    preceding_shards = Window.orderBy("first_doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
    shard_offsets = shards.select("file", start_offset.alias("start"))
    shards.join(shard_offsets, "file").write.parquet((folder / INDEX).path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    distribute_package(spark)
    folder = Location(spark, path)
    uri = folder.qualified_uri

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(uri, shard["file"], shard["start"])

    index = spark.read.parquet((folder / INDEX).path).select("file", "start")
    return index.repartitionByRange(max(1, index.count()), "start").mapInArrow(
        read_partition, _DOCUMENTS
    )


class TokenSequences:
    """Random access to the sequences of a dataset on local disk, for use in training.

    ``sequences[n]`` returns the token ids and attention mask of one sequence, as Arrow arrays
    backed by the memory-mapped file. Only the header of the containing batch is read.
    """

    def __init__(self, path: str) -> None:
        shards = pq.read_table(f"{path}/{INDEX}").sort_by("start").to_pylist()
        self._batches = [
            (f"{path}/{shard['file']}", offset)
            for shard in shards
            for offset in shard["batch_offsets"]
        ]
        self._firsts = lengths_to_offsets(
            [num_rows for shard in shards for num_rows in shard["batch_rows"]]
        )

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_index = self._firsts.searchsorted(index, "right") - 1
        file, offset = self._batches[batch_index]
        with pa.memory_map(file) as source:
            schema = pa.ipc.read_schema(source)
            source.seek(offset)
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        row = index - self._firsts[batch_index]
        return batch["input_ids"][row].values, batch["attention_mask"][row].values


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    folder_uri: str,
    seq_len: int,
) -> dict[str, list]:
    """Write one uniquely named stream file and return its index entry."""
    id_type = pa.uint16() if vocabulary.size <= 1 << 16 else pa.uint32()
    schema = pa.schema(
        {
            "input_ids": pa.list_(id_type, seq_len),
            "attention_mask": pa.list_(pa.bool_(), seq_len),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrows"
    offsets = [schema.serialize().size]
    row_counts = []
    num_docs = 0
    num_tokens = 0
    with (
        file_system.open_output_stream(f"{folder}/{file_name}") as sink,
        pa.ipc.new_stream(sink, schema) as writer,
    ):
        for ids, doc_ids, ends in _iter_sequence_chunks(batches, vocabulary, seq_len):
            writer.write_batch(
                batch := _build_sequence_batch(ids, doc_ids, ends, schema)
            )
            offsets.append(sink.tell())
            row_counts.append(len(batch))
            num_docs, num_tokens = num_docs + len(doc_ids), num_tokens + len(ids)
    entry = {"file": file_name, "n_documents": num_docs, "n_tokens": num_tokens}
    entry |= {"batch_offsets": offsets[:-1], "batch_rows": row_counts}
    return {column: [value] for column, value in entry.items()}


def _iter_sequence_chunks(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, seq_len: int
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield chunks of token ids, with the ids and end offsets of the documents ending in each.

    The length of every chunk except the last is a multiple of ``seq_len``.
    """
    ids = np.empty(0, ID_TYPE)
    doc_ids = pa.array([], pa.int64())
    ends = np.empty(0, np.int64)
    for batch in batches:
        new_ids, offsets = vocabulary.encode(batch["text"])
        ends = np.concatenate([ends, offsets[1:] + len(ids)])
        ids = np.concatenate([ids, new_ids])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        if chunk_size := len(ids) // seq_len * seq_len:
            num_docs = int(ends.searchsorted(chunk_size, "right"))
            yield ids[:chunk_size], doc_ids[:num_docs], ends[:num_docs]
            ids = ids[chunk_size:]
            doc_ids = doc_ids[num_docs:]
            ends = ends[num_docs:] - chunk_size
    if len(ids):
        yield ids, doc_ids, ends


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    list_type = schema.field("input_ids").type
    seq_len = list_type.list_size
    padding = (0, -len(ids) % seq_len)
    values = pa.array(np.pad(ids, padding)).cast(list_type.value_type)
    list_offsets = ends.searchsorted(np.arange(0, len(values) + 1, seq_len), "right")
    mask = pa.array(np.pad(np.ones(len(ids), bool), padding))
    columns = [
        pa.FixedSizeListArray.from_arrays(values, seq_len),
        pa.FixedSizeListArray.from_arrays(mask, seq_len),
        to_list_array(doc_ids, list_offsets),
        to_list_array(((ends - 1) % seq_len + 1).astype(np.int32), list_offsets),
    ]
    return pa.record_batch(columns, schema=schema)


def _read_shard(
    folder_uri: str, file_name: str, start: int
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(folder_uri)
    pending_ids = np.empty(0, ID_TYPE)
    with file_system.open_input_stream(f"{folder}/{file_name}") as source:
        for batch in pa.ipc.open_stream(source):
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([pending_ids, unpadded_ids.to_numpy()], dtype=ID_TYPE)
            rows = batch["doc_ends"].value_parent_indices().to_numpy()
            ends = (
                rows * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            offsets = np.append(0, ends + len(pending_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )
            start, pending_ids = start + int(offsets[-1]), ids[offsets[-1] :]
