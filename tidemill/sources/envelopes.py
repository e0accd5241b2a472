"""Batch and streaming readers for message envelope files. Schemas are never inferred."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidemill.functions.variants import Json, has_valid_sentinel, parse_with_sentinel
from tidemill.operators.selection import compute_once
from tidemill.schemas import ENVELOPE_SCHEMA
from tidemill.session import configure

FORMATS = ("json", "parquet", "orc")

# Maps each envelope column to its JSON key and extractor function.
_JSON_FIELDS = {
    "message_id": ("messageId", Json.string),
    "publish_time": ("publishTime", Json.string),
    "data": ("data", Json.string),
    "attributes": ("attributes", Json.string_map),
}


def read_envelopes(
    spark: SparkSession, path: str | list[str], file_format: str = "json"
) -> DataFrame:
    """Read envelopes from files or a directory tree, adding a ``file_name`` column.

    ``json`` means JSON Lines. Blank lines are skipped. A line that is not a well-formed
    envelope is returned in ``corrupt_line``, with the envelope columns set to null.
    """
    return _load(configure(spark).read, path, file_format)


def stream_envelopes(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    max_files: int | None = None,
) -> DataFrame:
    """Stream envelopes in the same format as :func:`read_envelopes`.

    Each new file is processed once, with at most ``max_files`` per micro-batch.
    """
    # By default Spark would ignore a file that arrives with a modification time a week old.
    reader = configure(spark).readStream.option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _load(reader, path, file_format)


def _load(
    reader: DataFrameReader | DataStreamReader, path: str | list[str], file_format: str
) -> DataFrame:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    reader = reader.option("recursiveFileLookup", True)
    if file_format == "json":
        return _parse_lines(
            reader.text(path, lineSep="\n").select("value", _file_name())
        )
    envelopes = reader.format(file_format).schema(ENVELOPE_SCHEMA).load(path)
    return envelopes.select(
        "*", _file_name(), F.lit(None).cast("string").alias("corrupt_line")
    )


def _file_name() -> Column:
    """Return the decoded source file name. Spark URI-encodes it, so + is literal, not a space."""
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded_name).alias("file_name")


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines, strictly enforcing the envelope schema.

    Spark's JSON reader would coerce a value of any type to a string.
    """
    line, parsed = F.col("value"), Json("parsed")
    is_corrupt = ~line.rlike(r"\A\s*\{") | ~has_valid_sentinel(parsed, line)
    for name, (key, _) in _JSON_FIELDS.items():
        is_corrupt |= F.isnull(name) & parsed[0][key].is_given()

    parsed_df = compute_once(
        lines.filter(line.rlike(r"(?U)\S")), "parsed", parse_with_sentinel(line)
    )
    typed_df = parsed_df.withColumns(
        {name: extract(parsed[0][key]) for name, (key, extract) in _JSON_FIELDS.items()}
    )
    return compute_once(typed_df, "corrupt_line", F.when(is_corrupt, line)).select(
        *(
            F.when(F.isnull("corrupt_line"), F.col(name)).alias(name)
            for name in _JSON_FIELDS
        ),
        "file_name",
        "corrupt_line",
    )
