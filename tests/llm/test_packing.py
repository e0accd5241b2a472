"""Tests that documents are split and packed losslessly into a near-minimal number of sequences."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, prose
from tests.support import make_df, collect_dicts, values
from tidemill.llm.packing import assemble_sequences, best_fit, pack, tokenize_and_split
from tidemill.llm.tokens import ID_TYPE
from tidemill.schemas import BIGINT, STRING, columns

ITEM_SCHEMA = columns(length=BIGINT, item=BIGINT, offset=STRING)


def get_validated_sequence_lengths(packed_df, capacity):
    """Return each sequence's length, asserting that it has no gaps, overlaps or overflow."""
    sequence_lengths = Counter()
    for offset, length, sequence_id in values(
        packed_df, "offset", "length", "sequence_id"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_best_fit_picks_fullest_bin_with_enough_capacity():
    assert list(best_fit([5, 7, 3, 5, 1], 10)) == [
        (0, 0),
        (1, 0),
        (1, 7),
        (0, 5),
        (4, 0),
    ]


def test_pieces_preserve_token_ids_of_each_row(spark, vocabulary, plain_ids):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, prose(1), prose(1)]
    doc_ids = [None, *range(1, len(texts) - 1), len(texts) - 2]
    packed_df = pack(
        tokenize_and_split(make_corpus_df(spark, texts, doc_ids), vocabulary, 64), 64
    )
    get_validated_sequence_lengths(packed_df, 64)

    expected = Counter(
        (doc_id, start // 64, start, tuple(tokens[start : start + 64]))
        for doc_id, tokens in zip(doc_ids, map(plain_ids, texts))
        for start in range(0, len(tokens), 64)
    )
    assert expected == Counter(
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            tuple(np.frombuffer(row["ids"], ID_TYPE)),
        )
        for row in collect_dicts(packed_df)
    )


def test_documents_round_trip_through_assembled_sequences(spark, vocabulary, plain_ids):
    texts = dict(
        zip([None, *range(40)], [*EDGE_CASE_TEXTS, *(prose(n, n) for n in range(20))])
    )
    docs = make_corpus_df(spark, list(texts.values()), list(texts))
    sequences_df = assemble_sequences(
        pack(tokenize_and_split(docs, vocabulary, 64), 64)
    )

    pieces_by_doc = {doc_id: {} for doc_id in texts}
    for sequence in collect_dicts(sequences_df):
        token_ids = np.frombuffer(sequence["ids"], ID_TYPE).tolist()
        offset = 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            pieces_by_doc[piece["doc_id"]][piece["piece"]] = token_ids[
                piece["offset"] : offset
            ]
        assert len(token_ids) == sequence["length"] == offset <= 64
    for doc_id, pieces in pieces_by_doc.items():
        assert [token for n in sorted(pieces) for token in pieces[n]] == plain_ids(
            texts[doc_id]
        )


def test_tree_merge_of_underfilled_bins_is_near_optimal(spark):
    rng = random.Random(6)
    lengths = [None, 0, 1_000, *(rng.randint(1, 90) for _ in range(1_500))]
    items_df = make_df(
        spark, ITEM_SCHEMA, [{"length": n, "item": i} for i, n in enumerate(lengths)]
    )
    packed_df = pack(items_df, 1_000, group_items=30, fan_in=4, nearly_full=0.98)

    assert packed_df.columns == ["length", "item", "sequence_id", "offset"]
    assert values(packed_df, "item", "length") == list(enumerate(lengths))
    sequence_lengths = get_validated_sequence_lengths(packed_df, 1_000)
    # Without merging, each of the 51 groups would waste about half a sequence.
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 1_000) + 5


def test_rejects_item_exceeding_capacity(spark):
    with pytest.raises(PySparkException, match="between 0 and 10"):
        pack(make_df(spark, ITEM_SCHEMA, [{"length": 11}]), 10)


def test_empty_input(spark, vocabulary):
    packed_df = pack(tokenize_and_split(make_corpus_df(spark, []), vocabulary))
    assert packed_df.isEmpty() and assemble_sequences(packed_df).isEmpty()
