"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
regardless of name. Texts are never truncated, and null text is treated as empty. The second stage
deduplicates identical rows. Empty input produces empty output.

Run as a script to write the final sequences: ``corpus_pipeline.py --data FOLDER --out FOLDER``.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.decontamination import drop_contaminated
from tidemill.llm.packing import assemble_sequences, pack, tokenize_and_split
from tidemill.llm.quality import filter_by_quality_score
from tidemill.llm.queries import train_quality_model, read_table
from tidemill.llm.repeats import deduplicate_text
from tidemill.llm.simhash import drop_near_duplicates
from tidemill.llm.tokens import Vocabulary
from tidemill.scratch import IterationStore, temporary_results
from tidemill.session import build_session
from tidemill.sources.locations import Location

logger = logging.getLogger(__name__)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality_score(docs, train_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings seen in an earlier document, and drop documents emptied as a result."""
    deduped_df = deduplicate_text(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and position in a sequence."""
    return pack(tokenize_and_split(docs, Vocabulary.load(spark)))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_strings),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch directory and retained until the
    next stage completes. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = IterationStore(spark)
    for name, stage in STAGES:
        with temporary_results():
            docs = store.advance(stage(spark, docs, sf_dir))
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s: %d rows", name, docs.count())
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, log each stage's row count, and write one Parquet row per sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--out", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)

    spark = build_session()
    if Location(spark, args.out).exists():
        parser.error(f"{args.out} already exists")
    with temporary_results():
        assemble_sequences(run(spark, args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
