"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get similar 64-bit hashes."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.trie_join import SUBTRIE_LEAVES, find_close_pairs
from tidemill.llm.words import text_or_empty, split_words
from tidemill.operators.graphs import connected_components
from tidemill.operators.selection import compute_once
from tidemill.operators.skew import join_group_aggregates
from tidemill.scratch import materialize_to_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def compute_simhashes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each id's SimHash ``fingerprint`` by bitwise majority vote over its shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Each shingle is ``shingle_words``
    words joined by spaces. All shingles, including duplicates, are hashed with XXH64 (seed 42).
    Shorter text forms a single shingle. Null, empty or blank text has fingerprint 0, and tied bits
    are 0. Rows with the same id, including null, pool their shingles, so duplicate rows have no
    effect. Text is never truncated, and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    lowercased = F.translate(
        text_or_empty(text_column), string.ascii_uppercase, string.ascii_lowercase
    )
    df = docs.select(F.col(id_column).alias("id"), lowercased.alias("text"))
    df = compute_once(df, "words", split_words(F.col("text")))
    last_start = F.greatest(F.size("words") - shingle_words, F.lit(0))
    df = df.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("start") + n) for n in range(shingle_words))
    )
    hashes = df.select(
        "id", F.when(F.size("words") > 0, F.xxhash64(shingle)).alias("hash")
    )
    bit_exprs = (
        f"if(2 * sum(shiftright(hash, {bit}) & 1) > count(hash), shiftleft(1L, {bit}), 0L)"
        for bit in range(64)
    )
    fingerprint = F.expr(" | ".join(bit_exprs)).alias("fingerprint")
    return hashes.groupBy("id").agg(fingerprint).toDF(id_column, "fingerprint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    subtrie_leaves: int = SUBTRIE_LEAVES,
) -> DataFrame:
    """Return each id with its ``fingerprint`` (see ``compute_simhashes``) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge. Each connected component
    is identified by its smallest id. Texts without words get no special treatment. Fingerprints
    are deduplicated before the search, so large groups of exact duplicates generate no pairs. For
    near duplicates, each task emits only the edges needed to connect them (a spanning forest).
    """
    simhashes = compute_simhashes(
        docs, shingle_words, id_column=id_column, text_column=text_column
    )
    fingerprints = materialize_to_scratch(
        simhashes.toDF("id", "fingerprint"), "simhashes"
    )
    distinct = materialize_to_scratch(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct"
    )
    edges = find_close_pairs(distinct, max_distance, subtrie_leaves, spanning=True)
    roots = connected_components(edges.toDF("source", "target")).toDF(
        "fingerprint", "root"
    )

    with_roots = distinct.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    components = join_group_aggregates(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_group_aggregates(
        fingerprints, components, ["fingerprint"]
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` component, unchanged.

    Ties on id are broken by the smallest text hash. Null ids sort last.
    """
    groups = group_near_duplicates(
        docs, shingle_words, max_distance, id_column=id_column, text_column=text_column
    )
    canonical = groups.filter(F.col(id_column).eqNullSafe(F.col("component_id")))
    join_key = F.struct(F.col(id_column).alias("id")).alias("key")
    df = docs.select(join_key, F.struct("*").alias("row")).join(
        canonical.select(join_key), "key", "left_semi"
    )
    id_window = Window.partitionBy("key").orderBy(F.xxhash64(F.col("row")[text_column]))
    ranked = df.withColumn("number", F.row_number().over(id_window))
    return ranked.filter("number = 1").select("row.*")


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
