"""Test lossless round trips and zero-copy random access for token files."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, prose
from tests.support import collect_dicts
from tidemill.llm.token_files import (
    INDEX,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tidemill.llm.tokens import ID_TYPE
from tidemill.session import setting

LENGTH = 16
TEXTS = [
    "a " * 15,
    *EDGE_CASE_TEXTS,
    *(prose(seed, seed) for seed in range(20)),
    "twice",
    "twice",
]
IDS = [None, *range(-3, len(TEXTS) - 5), len(TEXTS) - 6]


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    """Write several multi-batch shards from rows in descending ID order and return their directory."""
    path = tmp_path_factory.mktemp("token files")
    docs_df = make_corpus_df(spark, TEXTS[::-1], IDS[::-1])
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "100"):
        write_token_files(docs_df, vocabulary, str(path), LENGTH, shard_bytes=12_000)
    # Simulate a partial file left by a task whose executor was lost.
    (path / "shard-000000-abandoned.arrows").write_bytes(b"half a file")
    return path


def test_documents_are_read_back_in_id_order(spark, folder, plain_ids):
    rows = collect_dicts(read_token_files(spark, str(folder)).sort("start"))
    start = 0
    for row, doc_id, ids in zip(rows, IDS, map(plain_ids, TEXTS), strict=True):
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (
            doc_id,
            start,
            len(ids),
        )
        assert np.frombuffer(row["ids"], ID_TYPE).tolist() == ids
        start += len(ids)


def test_random_access_to_sequences_and_masks_is_zero_copy(folder, plain_ids):
    sequences = TokenSequences(str(folder))
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [sequences[i] for i in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before

    assert {(len(ids), len(mask), ids.type) for ids, mask in reversed_sequences} == {
        (16, 16, pa.uint16())
    }
    unpadded_tokens = [
        token
        for ids, mask in reversed_sequences[::-1]
        for token in ids.filter(mask).to_pylist()
    ]
    assert unpadded_tokens == [token for text in TEXTS for token in plain_ids(text)]
    num_padded = sum(mask.false_count > 0 for _, mask in reversed_sequences)
    assert 0 < num_padded <= pq.read_table(folder / INDEX).num_rows


def test_write_rejects_directory_with_existing_output(spark, vocabulary, folder):
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus_df(spark, ["a"]), vocabulary, str(folder))


def test_empty_input_round_trips(spark, vocabulary, tmp_path):
    write_token_files(make_corpus_df(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert len(TokenSequences(str(tmp_path))) == 0
