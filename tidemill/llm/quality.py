"""Train a text quality classifier on labeled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm import convnet
from tidemill.llm.convnet import ByteConvNet
from tidemill.llm.words import text_or_empty
from tidemill.workers import distribute_package

SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 24 << 20
KEEP_THRESHOLD = 0.3
FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ByteConvNet:
    """Train the quality model on the full text of a sample of documents labeled 0 or 1.

    Documents are sampled by id hash, up to ``sample_rows`` rows and ``sample_bytes`` bytes.
    The text is the model's only input.

    Null ids and other label values are ignored, and null text is treated as empty. Rows are
    deduplicated by id, using the mean label and the lexicographically smallest text. With no
    training examples, the model always predicts 0.5.
    """
    label = F.col(label_column).cast("double")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(F.col(id_column).alias("id"))
    texts = docs.select(id_column, text_or_empty(text_column).cast("binary")).toDF(
        "id", "text"
    )
    sizes = texts.groupBy("id").agg(F.max(F.octet_length("text")).alias("size"))
    labeled = labels_by_id.agg(F.avg(label).alias("label")).join(sizes, "id")
    eligible = labeled.filter(F.col("size") <= sample_bytes)
    sampled = eligible.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    sampled = sampled.filter(np.cumsum(sampled["size"].to_numpy()) <= sample_bytes)

    sampled_df = F.broadcast(docs.sparkSession.createDataFrame(sampled, labeled.schema))
    examples = (
        texts.join(sampled_df, "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    train_data = examples.toArrow().sort_by("id")
    return convnet.train(
        train_data["text"].combine_chunks(), train_data["label"].to_numpy()
    )


def quality_score(
    docs: DataFrame, model: ByteConvNet, text_column: str = "text"
) -> Column:
    """Return the predicted probability of label 1 for each text in ``docs``, without truncation.

    The score depends only on the text, so duplicate rows get the same score. Null text is treated
    as empty.
    """
    distribute_package(docs.sparkSession)

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(texts))

    return predict(text_or_empty(text_column))


def filter_by_quality_score(
    docs: DataFrame,
    model: ByteConvNet,
    threshold: float = KEEP_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return docs.filter(quality_score(docs, model, text_column) >= threshold)
