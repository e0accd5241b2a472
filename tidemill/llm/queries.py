"""Predefined queries that apply each operator to a directory of corpus tables.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text), each stored as ``NAME.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import packing, quality, simhash
from tidemill.llm.chat import render_perspectives
from tidemill.llm.convnet import ByteConvNet
from tidemill.llm.cross_entropy import cross_entropy_difference
from tidemill.llm.decontamination import flag_contaminated
from tidemill.llm.licenses import scan_licenses
from tidemill.llm.repeats import remove_repeated_substrings
from tidemill.llm.token_files import read_token_files, write_token_files
from tidemill.llm.tokens import Vocabulary
from tidemill.operators.selection import repartition_if_small
from tidemill.operators.skew import broadcast_if_small
from tidemill.scratch import create_scratch_dir
from tidemill.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and text of every document in the corpus."""
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> ByteConvNet:
    """Train the quality model on labeled ``docs``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(
        docs, labels.filter(~quality.is_held_out(F.col("doc_id")))
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a training example per participant, with loss masks."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def compute_cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality set and the corpus."""
    labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    positives = broadcast_if_small(
        labels.select("doc_id", F.lit(True).alias("is_good")).distinct()
    )
    docs = read_documents(spark, data_dir).join(positives, "doc_id", "left")
    return cross_entropy_difference(docs, F.col("is_good")).drop("token_differences")


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    scored = docs.select(
        "doc_id",
        quality.is_held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_score(docs, train_quality_model(docs, data_dir)).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.KEEP_THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with its checksum."""
    pieces = packing.tokenize_and_split(
        read_documents(spark, data_dir), Vocabulary.load(spark)
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def exported_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back their records, with checksums."""
    path = create_scratch_dir(spark, "token-files").location.path
    write_token_files(read_documents(spark, data_dir), Vocabulary.load(spark), path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching items."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a hash of the remaining bytes."""
    deduplicated = remove_repeated_substrings(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
