"""End-to-end tests for the chained corpus pipeline stages. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import make_corpus_df, prose
from tests.support import collect_dicts, values
from tidemill.llm.tokens import ID_TYPE
from tidemill.scratch import materialize_to_scratch

PASSAGE, LEAK = prose(900, 55), prose(901, 20)


def make_low_quality_text(seed):
    return prose(seed, 20).replace(" ", "### ")


def write_tables(spark, base_dir, docs, labels, benchmark_items):
    docs.write.parquet(f"{base_dir}/documents.parquet")
    labels_df = spark.createDataFrame(list(labels.items()), "doc_id long, quality int")
    labels_df.write.parquet(f"{base_dir}/labels.parquet")
    benchmark_df = make_corpus_df(spark, benchmark_items).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{base_dir}/benchmark.parquet")


def test_each_defect_is_removed_by_expected_stage(spark, tmp_path, plain_ids):
    clean_texts = {doc_id: prose(doc_id, 20) for doc_id in range(20)} | {
        20: prose(20, 2_000)
    }
    texts = clean_texts | {
        doc_id: make_low_quality_text(doc_id) for doc_id in range(21, 40)
    }
    labels = {doc_id: int(doc_id in clean_texts) for doc_id in texts}
    texts |= {
        50: clean_texts[1].upper().swapcase(),
        51: clean_texts[20] + " vovovo",
        60: PASSAGE,
        61: f"{prose(61, 9)}\n{PASSAGE}",
        70: f"{prose(70, 9)} {LEAK}",
    }
    docs = make_corpus_df(spark, list(texts.values()), list(texts)).withColumn(
        "n_chars", F.length("text")
    )
    write_tables(spark, tmp_path, docs, labels, [LEAK])

    remaining_ids = set(texts)
    dropped_per_stage = []
    input_dtypes = docs.dtypes
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize_to_scratch(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        dropped_per_stage.append(
            remaining_ids - (remaining_ids := set(values(docs, "doc_id")))
        )
    assert dropped_per_stage == [set(range(21, 40)), {50, 51}, set(), {70}]

    expected = clean_texts | {60: PASSAGE, 61: f"{prose(61, 9)}\n"}
    assert dict(values(docs, "doc_id", "text")) == expected
    assert all(
        n_chars == len(text) for n_chars, text in values(docs, "n_chars", "text")
    )
    tokens_by_doc = {doc_id: [] for doc_id in expected}
    for row in collect_dicts(packing_stage(spark, docs, str(tmp_path)).sort("piece")):
        tokens_by_doc[row["doc_id"]] += np.frombuffer(row["ids"], ID_TYPE).tolist()
    assert tokens_by_doc == {
        doc_id: plain_ids(text) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("texts", "ids", "expected"),
    [([None, None, ""], [2, 2, None], [(2, 1, 0)]), ([], [], [])],
)
def test_run_handles_nulls_duplicates_and_empty_input(
    spark, tmp_path, texts, ids, expected
):
    write_tables(spark, tmp_path, make_corpus_df(spark, texts, ids), {}, [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert values(packed_df, "doc_id", "length", "offset") == expected


def test_cli_writes_sequences_and_cleans_up_scratch_tables(
    spark, tmp_path, shared, plain_ids
):
    write_tables(
        spark, tmp_path, make_corpus_df(spark, [PASSAGE, PASSAGE, LEAK]), {}, [LEAK]
    )
    argv = ["--data", str(tmp_path), "--out", f"{tmp_path}/sequences"]
    corpus_pipeline.main(argv)

    [token_bytes] = values(spark.read.parquet(argv[-1]), "ids")
    assert np.frombuffer(token_bytes, ID_TYPE).tolist() == plain_ids(PASSAGE)
    assert shared.exists() and shared.glob("*/*/*.parquet") == []
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
