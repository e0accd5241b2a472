"""Find benchmark passages in training documents, even where some of their words were replaced.

A *spaced seed* (Ma, Tromp and Li, "PatternHunter", 2002) hashes the words where a mask is 1 and
ignores those where it is 0. The benchmark and corpus are joined on their seeds. Each hit is a
candidate alignment of an item with a document, which is then verified word by word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.words import NOT_ALPHANUMERIC, text_or_empty, hash_words
from tidemill.operators.selection import compute_once
from tidemill.operators.skew import BROADCAST_ROWS, broadcast_if_small
from tidemill.scratch import materialize_to_scratch

_MAX_FILTER_WORDS = 1 << 22
_BITS_PER_SEED = 4


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words of which at most ``substitutions`` differ.

    An item shorter than the window must match in full. If it has at least ``tolerant_from`` words,
    one may differ. Single-word items are searched for too, and match every occurrence of the word.

    The masks must be lossless: wherever the substitutions are, some mask placement must avoid them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    tolerant_from: int = 7

    def __post_init__(self) -> None:
        if self.tolerant_from < 2:
            raise ValueError("tolerant_from must be at least 2")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"the masks would miss substitutions at {mismatches}")

    def allowed(self, size: int) -> int:
        """Return the number of substitutions allowed for an item of ``size`` words."""
        if size >= self.window:
            return self.substitutions
        return min(self.substitutions, 1) if size >= self.tolerant_from else 0

    def masks_for(self, size: int) -> tuple[str, ...]:
        """Return lossless masks for an item of ``size`` words.

        For a short item with one substitution, each mask skips one of ``tolerant_from`` words.
        """
        if size >= self.window:
            return self.masks
        if not self.allowed(size):
            return ("1" * size,)
        ones = "1" * (self.tolerant_from - 1)
        return (ones, *(f"{ones[:i]}0{ones[i:]}" for i in range(1, len(ones))))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return one row per matching alignment of a ``benchmark`` item (``item_id``, ``text``).

    Each row has the document's id, ``item_id``, the ``start`` and exclusive ``end`` word offsets in
    the document from the first overlapping window to the last, and the ``substitutions`` between
    them. Words are runs of letters and digits, and case and punctuation are ignored.

    Null or empty texts and empty tables produce no overlaps; other texts are searched in full. Null
    ids are valid, duplicate rows on either side count once, and other columns are ignored.

    The benchmark's seeds are broadcast if there are at most ``broadcast_rows`` of them. Otherwise a
    Bloom filter of bounded size is broadcast to prefilter a shuffle join, with the same result.
    """
    overlaps = _compute_overlaps(
        _add_row_key(docs, id_column, text_column), benchmark, rule, broadcast_rows
    )
    return overlaps.select(
        F.col("doc.id").alias(id_column), "item_id", "start", "end", "substitutions"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, a ``contaminated`` flag (see ``find_overlaps``), the sorted matching
    ``item_ids``, and its ``longest_overlap`` in words, which is 0 for a clean row.
    """
    keyed_docs = _add_row_key(docs, id_column, text_column)
    overlap_stats = (
        _compute_overlaps(keyed_docs, benchmark, rule, BROADCAST_ROWS)
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(F.col("end") - F.col("start")).alias("longest"),
        )
    )
    return (
        keyed_docs.select("doc")
        .join(overlap_stats, "doc", "left")
        .select(
            F.col("doc.id").alias(id_column),
            F.isnotnull("longest").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("longest", F.lit(0)).alias("longest_overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with no benchmark overlap (see ``find_overlaps``), unchanged."""
    keyed_docs = _add_row_key(docs, id_column, text_column)
    contaminated = (
        _compute_overlaps(keyed_docs, benchmark, rule, BROADCAST_ROWS)
        .select("doc")
        .distinct()
    )
    contaminated = broadcast_if_small(
        materialize_to_scratch(contaminated, "contaminated")
    )
    return keyed_docs.join(contaminated, "doc", "left_anti").select("row.*")


def _add_row_key(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add a non-null, unambiguous join key made of each row's id and a hash of its text."""
    text = text_or_empty(text_column)
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"))
    return df.select(key.alias("doc"), text.alias("text"), F.struct("*").alias("row"))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, broadcast_rows: int
) -> DataFrame:
    words = hash_words(F.col("text"), NOT_ALPHANUMERIC)
    all_items = benchmark.select("item_id", text_or_empty("text").alias("text"))
    all_items = all_items.select("item_id", words.alias("words")).withColumn(
        "item", F.xxhash64("words")
    )
    # Deduplicate items with the same words so that they are searched for only once.
    items = materialize_to_scratch(
        all_items.select("item", "words").distinct(), "benchmark-items"
    )
    items = items.withColumn("size", F.least(F.size("words"), F.lit(rule.window)))
    words_by_size = dict(
        items.groupBy("size").agg(F.sum(F.size("words") + 1)).collect()
    )
    total_words = sum(words_by_size.values())
    can_broadcast = total_words * len(rule.masks) <= broadcast_rows
    maybe_broadcast = F.broadcast if can_broadcast else lambda df: df

    # Each mask adds a seed per corpus word, so only add short-item masks for sizes that occur.
    sizes = sorted({rule.window, *words_by_size} - {0})
    masks = sorted({mask for size in sizes for mask in rule.masks_for(size)})
    item_seeds = reduce(
        DataFrame.union, (_generate_item_seeds(items, size, rule) for size in sizes)
    )
    doc_seeds = _generate_seeds(compute_once(docs, "words", words), masks).select(
        "seed", "doc", "position"
    )
    if not can_broadcast:
        doc_seeds = _apply_bloom_filter(
            doc_seeds, item_seeds, min(total_words, _MAX_FILTER_WORDS)
        )
    shift = (F.col("position") - F.col("in_item")).alias("shift")
    hits = (
        doc_seeds.join(maybe_broadcast(item_seeds), "seed")
        .select("doc", "item", shift)
        .distinct()
    )
    hits = materialize_to_scratch(hits, "seed-hits")

    candidates = docs.join(broadcast_if_small(hits, broadcast_rows), "doc", "left_semi")
    candidates = compute_once(candidates, "doc_words", words)
    alignments = candidates.select("doc", "doc_words").join(
        hits.join(maybe_broadcast(items), "item"), "doc"
    )
    verified = _verify_alignments(alignments, rule).distinct()
    return verified.join(all_items.select("item", "item_id").distinct(), "item")


def _generate_item_seeds(items: DataFrame, size: int, rule: OverlapRule) -> DataFrame:
    """Generate seeds for items of one ``size``. Short items match in full, so a prefix suffices."""
    selected_items = items.filter(F.col("size") == size)
    if size < rule.window and rule.allowed(size):
        selected_items = selected_items.withColumn(
            "words", F.slice("words", 1, rule.tolerant_from)
        )
    seeds = _generate_seeds(selected_items, rule.masks_for(size))
    return seeds.select("seed", "item", F.col("position").alias("in_item"))


def _generate_seeds(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Generate a ``seed`` for each mask at each ``position`` of ``words`` where it fits."""
    position = F.col("position")

    def compute_seed(mask: str) -> Column:
        salt = F.xxhash64(F.lit(mask))
        seed_words = (
            F.get("words", position + offset) for offset in _mask_offsets(mask)
        )
        return F.when(
            position + len(mask) <= F.size("words"), F.xxhash64(salt, *seed_words)
        )

    exploded = df.select("*", F.posexplode("words").alias("position", "word"))
    seeds = F.stack(F.lit(len(masks)), *map(compute_seed, masks))
    return exploded.select("*", seeds.alias("seed")).filter(F.isnotnull("seed"))


def _apply_bloom_filter(
    seeds: DataFrame, item_seeds: DataFrame, num_slots: int
) -> DataFrame:
    """Prefilter ``seeds`` with 64-bit Bloom filters of ``item_seeds``. May keep false positives."""
    slot = F.pmod(F.shiftrightunsigned("seed", 6 * _BITS_PER_SEED), F.lit(num_slots))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(seed, {6 * n}) & 63))"
        for n in range(_BITS_PER_SEED)
    )
    seed_bits = F.expr(" | ".join(bit_exprs))
    filters = item_seeds.groupBy(slot.alias("slot")).agg(
        F.bit_or(seed_bits).alias("bits")
    )
    probed = seeds.withColumn("slot", slot).join(F.broadcast(filters), "slot")
    return probed.filter(seed_bits.bitwiseAND(F.col("bits")) == seed_bits).select(
        *seeds.columns
    )


def _verify_alignments(alignments: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the alignments with an overlap. Item word n is compared with document word n + shift."""
    shift, item_size = F.col("shift"), F.size("words")
    low = F.greatest(shift, F.lit(0))
    high = F.least(shift + item_size, F.size("doc_words"))
    mismatches = F.filter(
        F.sequence(low, high - 1),
        lambda pos: F.get("doc_words", pos) != F.get("words", pos - shift),
    )
    df = compute_once(
        alignments, "breaks", F.concat(F.array(low - 1), mismatches, F.array(high))
    )

    # The longest span after a break includes the allowed mismatches and ends at the next break.
    max_mismatches = F.get(
        F.lit([rule.allowed(size) for size in range(rule.window + 1)]), F.col("size")
    )

    def get_longest_span(break_pos: Column, break_index: Column) -> Column:
        end = F.get(
            "breaks", F.least(break_index + max_mismatches + 1, F.size("breaks") - 1)
        )
        return F.struct((break_pos + 1).alias("start"), end.alias("end"))

    min_length = F.col("size")
    valid_spans = F.filter(
        F.transform("breaks", get_longest_span), lambda s: s.end - s.start >= min_length
    )
    df = compute_once(df, "stretches", valid_spans).filter(F.size("stretches") > 0)
    start = F.array_min("stretches.start")
    end = F.array_max("stretches.end")
    span_mismatches = F.filter(
        "breaks", lambda pos: (pos >= F.col("start")) & (pos < F.col("end"))
    )
    spans = df.withColumns({"start": start, "end": end})
    return spans.select(
        "doc", "item", "start", "end", F.size(span_mismatches).alias("substitutions")
    )
