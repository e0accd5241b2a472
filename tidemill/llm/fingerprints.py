"""Compute document fingerprints by consistent weighted sampling.

The method is that of Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching"
(2010). The probability that two documents match on a sample equals the generalized Jaccard
similarity of their term counts: the sum of the per-term minimums over the sum of the maximums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.words import text_or_empty, hash_words
from tidemill.operators.selection import compute_once

NUM_SAMPLES = 64

# Number of samples drawn per batch. Batching keeps the generated code small.
_LANES = 8
# A document's minimum priority is exponentially distributed, with its total weight as the rate. It
# exceeds this multiple of its mean about twice in a billion samples.
_PRUNING_THRESHOLD = 20.0


def weighted_fingerprints(
    docs: DataFrame,
    num_samples: int = NUM_SAMPLES,
    *,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``keys`` and ``signature``, an array of ``num_samples`` integers.

    Terms are lower-cased, whitespace-separated words, weighted by their counts. Null, empty and
    blank texts all get the same signature. Rows with equal keys, including null keys, are merged
    into one document using each term's maximum count, so duplicate rows have no effect. Texts are
    never truncated, other columns are ignored, and empty input gives empty output.

    Sampling runs map-side; only the samples are shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*keys, text_or_empty(text_column)).toDF(*key_aliases, "text")
    batches = F.explode(F.lit(list(range(0, num_samples, _LANES))))
    terms = _term_counts(texts, key_aliases).withColumn("batch", batches)
    draws = terms.withColumn("seed", F.xxhash64("term", "batch")).withColumns(
        _uniform_draws()
    )
    # A priority depends only on the term and its step, so it identifies the selected sample.
    min_hashes = F.array(*(F.hash(F.min(_priority(lane))) for lane in range(_LANES)))
    batch_samples = draws.groupBy(*key_aliases, "batch").agg(
        min_hashes.alias("winners")
    )
    sorted_batches = F.sort_array(F.collect_list(F.struct("batch", "winners")))[
        "winners"
    ]
    signature = F.slice(F.flatten(sorted_batches), 1, num_samples)
    return batch_samples.groupBy(*key_aliases).agg(signature).toDF(*keys, "signature")


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of samples on which two signatures match, from 0 to 1."""
    matches = F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    return F.size(matches) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight hexadecimal digits per sample."""
    return F.array_join(
        F.transform(signature, lambda value: F.format_string("%08x", value)), ""
    )


def _term_counts(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run-length encode each document's sorted words into distinct terms and their ``weight``."""
    terms = F.col("terms")
    run_bounds = F.filter(
        F.sequence(F.lit(0), F.size(terms)),
        lambda end: (end == 0) | ~F.get(terms, end).eqNullSafe(F.get(terms, end - 1)),
    )
    df = compute_once(texts, "terms", F.sort_array(hash_words(F.col("text"))))
    df = compute_once(df, "bounds", run_bounds)
    run_ends = F.posexplode_outer(F.slice("bounds", 2, F.size("bounds"))).alias(
        "run", "end"
    )
    return df.select("*", run_ends).select(
        *keys,
        F.get(terms, F.col("end") - 1).alias("term"),
        F.coalesce(F.col("end") - F.get("bounds", "run"), F.lit(1))
        .cast("double")
        .alias("weight"),
        (_PRUNING_THRESHOLD / F.greatest(F.size(terms), F.lit(1))).alias("hopeless"),
    )


def _uniform_draws() -> dict[str, Column]:
    """Return four Uniform(0, 1) draws per lane, which depend only on the term and the sample."""
    draws = {}
    for i in range(4 * _LANES):
        hash32_expr = (
            f"shiftright(xxhash64(seed ^ {i // 2}), {32 * (i % 2)}) & {2**32 - 1}"
        )
        draws[f"uniform_{i}"] = F.expr(f"(({hash32_expr}) + 0.5D) * {2.0**-32!r}D")
    return draws


def _priority(lane: int) -> Column:
    """Return a weighted term's priority in one sample. The term with the minimum value is selected.

    The method draws r and c from Gamma(2, 1) and a uniform offset b for each term. The weight w is
    quantized to step t = floor(ln(w) / r + b), and the priority is c / exp(r * (t - b + 1)).

    With uniform u1 to u4, take c = -ln(u3 * u4), r = -ln(u1 * u2) and b = -ln(u2) / r, which is
    uniform and independent of r. The priority is then c * u1 * (u1 * u2) ** t, and t is zero
    whenever w * u1 < 1. Logarithms are the main cost, so if a term's lower bound already exceeds
    the pruning threshold, that bound is returned instead.
    """
    u1, u2, u3, u4 = (F.col(f"uniform_{4 * lane + i}") for i in range(4))
    weight = F.col("weight")
    is_step_zero = weight * u1 < 1
    r, c = -F.ln(u1 * u2), -F.ln(u3 * u4)
    step = F.floor(F.ln(weight / u2) / r)
    exact_priority = c * u1 * F.when(is_step_zero, 1.0).otherwise(F.exp(-r * step))
    lower_bound = (1 - u3 * u4) * u1 * F.when(is_step_zero, 1.0).otherwise(u2 / weight)
    return F.when(lower_bound > F.col("hopeless"), lower_bound).otherwise(
        exact_priority
    )
