"""Tests for the byte-level quality classifier: forward pass, gradients and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, prose
from tests.support import assert_same_rows, values
from tidemill.llm import convnet, quality
from tidemill.llm.convnet import CHUNK_BYTES, CHUNK_OVERLAP, ByteConvNet
from tidemill.llm.queries import compute_quality_scores, read_table


@pytest.fixture
def net():
    rng = np.random.default_rng(1)
    return ByteConvNet(
        rng.normal(-0.2, 0.3, (3, 257, 4)), rng.normal(size=8), np.ones(1)
    )


def reference_probability(net, text):
    data = list((text or "").encode())
    data += [256] * (CHUNK_BYTES - len(data))
    last_start = len(data) - CHUNK_BYTES
    conv_outputs = [
        net.filters[[0, 1, 2], data[i : i + 3]].sum(0) for i in range(len(data) - 2)
    ]
    chunk_starts = [*range(0, last_start, CHUNK_BYTES - CHUNK_OVERLAP), last_start]
    max_pooled = np.array(
        [np.max(conv_outputs[i : i + CHUNK_BYTES - 2], 0) for i in chunk_starts]
    ).clip(0)
    return 1 / (
        1
        + np.exp(
            -np.append(max_pooled.mean(0), max_pooled.max(0)) @ net.weights
            - net.bias[0]
        )
    )


def test_scores_match_reference_and_filter_leaves_rows_unchanged(spark, net):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(1, 200)[:size] for size in (200, 256, 257, 496, 497, 1_000)),
    ]
    docs = make_corpus_df(spark, texts * 2, [*range(len(texts))] * 2)
    expected = [reference_probability(net, text) for text in texts]
    scored_df = docs.select("doc_id", quality.quality_score(docs, net).alias("score"))
    assert dict(values(scored_df, "doc_id", "score")) == pytest.approx(
        dict(enumerate(expected))
    )

    threshold = float(np.mean(expected))
    passing_ids = [
        doc_id for doc_id, score in enumerate(expected) if score >= threshold
    ]
    filtered_df = quality.filter_by_quality_score(docs, net, threshold)
    assert_same_rows(filtered_df, docs.where(F.col("doc_id").isin(passing_ids)))


def test_gradients_match_finite_differences(net):
    texts = pa.array([prose(1, 90), "", "short"])
    labels = np.array([1.0, 0.0, 0.0])
    rng = np.random.default_rng(2)

    def compute_loss():
        return -np.log(np.abs(1 - labels - net.predict(texts))).mean()

    gradients = net.gradients(texts, labels)
    for parameter, gradient in zip((net.filters, net.weights, net.bias), gradients):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=parameter.shape)
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_json_round_trip_preserves_predictions():
    texts = pa.array([prose(1), "### ###", ""])
    trained = convnet.train(texts, np.array([1.0, 0.0, 0.0]), steps=5)
    loaded = ByteConvNet.from_json(trained.to_json())
    assert loaded.predict(texts).tolist() == trained.predict(texts).tolist()


def test_held_out_accuracy_meets_thresholds(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    held_out = (
        compute_quality_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert len(held_out) > 50 and held_out.score.between(0, 1).all()
    assert held_out.predicted[held_out.quality == 1].mean() >= 0.98
    assert held_out.predicted[held_out.quality == 0].mean() <= 0.25


def test_training_sample_is_bounded_and_deduplicated_by_id(spark, monkeypatch):
    monkeypatch.setattr(convnet, "train", lambda x, y: sorted(zip(x.to_pylist(), y)))
    docs = make_corpus_df(
        spark, ["aa", "aa", None, "c" * 99, "d", "e", "f"], [0, 0, 1, 2, 3, 4, None]
    )
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 0), (1, 0), (2, 1), (3, None), (4, 7), (None, 1), (9, 1)],
        "doc_id long, quality int",
    )
    assert quality.fit_quality_model(docs, labels_df, sample_bytes=50) == [
        (b"", 0),
        (b"aa", 0.5),
    ]
    assert len(quality.fit_quality_model(docs, labels_df, sample_rows=1)) == 1


def test_scores_are_one_half_without_training_data(spark):
    docs = make_corpus_df(spark, [])
    model = quality.fit_quality_model(
        docs, docs.select("doc_id", F.lit(1).alias("quality"))
    )
    assert model.predict(pa.array(["anything", None])).tolist() == [0.5, 0.5]
    assert quality.filter_by_quality_score(docs, model).isEmpty()
