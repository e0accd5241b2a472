"""Mine templates from free-text log messages, and detect new or surging templates.

Messages are grouped by their first line. Remaining lines, such as a stack trace, are reported as
variants of that line's template. Numbers, paths, addresses and quoted words are masked up front,
which leaves far fewer distinct *shapes* (masked first lines) than messages. Names and other IDs are
detected by comparing shapes: a *gap* is a token position in a service's otherwise identical shapes.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.text import mask_numbers
from tidemill.functions.times import HOUR, as_utc, instant
from tidemill.operators.selection import compute_once
from tidemill.operators.services import is_error
from tidemill.operators.skew import join_group_aggregates
from tidemill.scratch import materialize

WILDCARD = "<*>"
MIN_VARIANTS = 4

_VALUES = (
    # A path, a dotted name, an email address or a quoted word.
    r"""(?<!\S)(?:[^\s/.@=]*+(?:/|[.@](?=\p{L}))\S*+|["']\S++)""",
    # The value of a key=value pair.
    r"(?<==)\S++",
)
_REPEATED_PHRASE = r"( \S++(?: \S++)??)\1{2,}+(?!\S)"
# A token in at most this many logs may be an ID, so it counts as a wildcard when comparing shapes.
_RARE_WORD_LOGS = 2
_PASSES = 2


def summarize_template_activity(
    logs: DataFrame,
    as_of: datetime,
    recent_window: timedelta = HOUR,
    min_variants: int = MIN_VARIANTS,
    min_new_logs: int = 3,
    max_new_p_value: float = 1e-3,
    min_surge_score: float = 4.0,
    min_surge_factor: float = 2.0,
) -> DataFrame:
    """Return one row per service and log template, with its ``status`` in ``recent_window``.

    ``expected_recent`` is the count predicted by the template's historical share of the service's
    logs, so an overall traffic increase is not flagged. ``surge_score`` is the excess over that
    count in Poisson standard deviations. A template is ``surging`` if the score reaches
    ``min_surge_score`` and the observed-to-expected ratio reaches ``min_surge_factor``.

    A template seen only in the recent window is ``new`` if it has at least ``min_new_logs`` logs
    and the probability of all of them falling there by chance is at most ``max_new_p_value``.
    Otherwise it is ``rare``. All other templates are ``steady``, as is the empty message unless it
    is surging.
    """
    shapes = materialize(_count_shapes(logs, as_utc(as_of) - recent_window))
    shape_counts = shapes.groupBy("service", "shape").agg(
        F.sum("occurrences").alias("logs")
    )
    traces = (
        join_group_aggregates(
            shapes, mine_templates(shape_counts, min_variants), ["service", "shape"]
        )
        .groupBy("service", "template", "trace")
        .agg(*_totals())
    )
    trace_variant = F.when(F.col("trace") != "", F.struct("occurrences", "trace"))
    templates = traces.groupBy("service", "template").agg(
        *_totals(),
        F.coalesce(F.sum(trace_variant["occurrences"]), F.lit(0)).alias("with_trace"),
        F.count(trace_variant).alias("trace_variants"),
        F.max(trace_variant)["trace"].alias("common_trace"),
    )

    observed = F.col("recent_count")
    expected = F.col("expected_recent")
    growth = F.col("growth")
    baseline_count = F.col("occurrences") - observed
    service_growth = shapes.groupBy("service").agg(
        F.try_divide(F.sum(observed), F.sum(baseline_count)).alias("growth")
    )
    p_value = F.coalesce(F.pow(growth / (1 + growth), observed), F.lit(0.0))
    is_significant = (observed >= min_new_logs) & (p_value <= max_new_p_value)
    is_unseen = (baseline_count == 0) & (F.col("template") != "")
    is_surging = (F.col("surge_score") >= min_surge_score) & (
        observed >= min_surge_factor * expected
    )
    status = (
        F.when(is_unseen, F.when(is_significant, "new").otherwise("rare"))
        .when(is_surging, "surging")
        .otherwise("steady")
    )
    return (
        join_group_aggregates(templates, service_growth, ["service"])
        .withColumn("expected_recent", F.coalesce(baseline_count * growth, F.lit(0.0)))
        .withColumn("surge_score", (observed - expected) / F.sqrt(expected + 1))
        .withColumn("status", status)
        .drop("growth")
    )


def mine_templates(shapes: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Infer a ``template`` for each distinct ``service`` and ``shape``, given its ``logs`` count.

    The second pass merges shapes that the first pass missed into the templates it produced.
    """
    shapes = shapes.withColumn("template", F.col("shape"))
    for _ in range(_PASSES):
        candidates = shapes.groupBy("service", "template").agg(
            F.sum("logs").alias("logs")
        )
        generalized = _generalize(materialize(candidates), min_variants)
        shapes = materialize(
            join_group_aggregates(shapes, generalized, ["service", "template"])
            .withColumn("template", F.col("general"))
            .drop("general")
        )
    return shapes.drop("logs")


def _count_shapes(logs: DataFrame, recent_cutoff: datetime) -> DataFrame:
    masked = mask_numbers(F.coalesce("message", F.lit("")), WILDCARD)
    for pattern in _VALUES:
        masked = F.regexp_replace(masked, pattern, WILDCARD)
    lines = F.array_remove(
        F.split(F.regexp_replace(masked, _REPEATED_PHRASE, "$1"), r" ?\n ?"), ""
    )
    # Deduplicate lines so that stack traces differing only in depth are grouped together.
    trace_lines = F.array_distinct(F.slice("lines", 2, F.size("lines")))
    return (
        compute_once(logs, "lines", lines)
        .groupBy(
            "service",
            F.coalesce(F.get("lines", 0), F.lit("")).alias("shape"),
            F.array_join(trace_lines, "\n").alias("trace"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_error()).alias("errors"),
            F.count_if(F.col("event_time") > instant(recent_cutoff)).alias(
                "recent_count"
            ),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def _totals() -> list[Column]:
    return [
        *(
            F.sum(name).alias(name)
            for name in ("occurrences", "errors", "recent_count")
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _generalize(candidates: DataFrame, min_variants: int) -> DataFrame:
    """Add ``general``: the template with its variable tokens replaced by wildcards.

    A token is variable if its gap has at least ``min_variants`` distinct tokens, or if a wildcard
    in that gap already covers at least as many logs. It is also variable if it follows a *cue*: a
    token, such as "tenant", whose successors often appear in high-cardinality gaps. Cues apply
    across all services, including to rare shapes.
    """
    tokens = materialize(_extract_word_contexts(candidates))
    token = F.col("word")
    gap_stats = tokens.groupBy("gap").agg(
        (F.count_distinct(token) >= min_variants).alias("is_varied"),
        F.sum(F.when(token == WILDCARD, F.col("logs"))).alias("wildcard_logs"),
    )
    token_stats = materialize(join_group_aggregates(tokens, gap_stats, ["gap"]))
    bigrams = token_stats.groupBy("cue", "word").agg(
        F.max("is_varied").alias("is_value")
    )
    value_count = F.count_if("is_value")
    cues = bigrams.groupBy("cue").agg(
        ((value_count >= 2 * min_variants) & (4 * value_count >= F.count("*"))).alias(
            "is_cued"
        )
    )
    is_variable = (
        F.col("is_varied")
        | F.col("is_cued")
        | (F.col("wildcard_logs") >= F.col("logs"))
    )
    variable_positions = (
        join_group_aggregates(
            token_stats, cues.filter(F.isnotnull("cue")), ["cue"], "left"
        )
        .filter(is_variable)
        .groupBy("line")
        .agg(F.collect_list("position").alias("positions"))
    )
    masked_tokens = F.transform(
        F.split("template", " "),
        lambda x, i: F.when(F.array_contains("positions", i), WILDCARD).otherwise(x),
    )
    return (
        candidates.withColumn("line", _line_id())
        .join(variable_positions, "line", "left")
        .select(
            "service", "template", F.array_join(masked_tokens, " ").alias("general")
        )
    )


def _line_id() -> Column:
    return F.xxhash64(F.isnull("service"), "service", "template")


def _extract_word_contexts(candidates: DataFrame) -> DataFrame:
    """Return one row per token with its ``line``, ``position``, ``cue`` and context hash ``gap``."""
    token, position = F.col("word"), F.col("position")
    # The first token has no predecessor, so its cue is its trailing delimiter, as in "name: ...".
    cue = F.coalesce(
        F.get("words", position - 1), F.regexp_substr(token, F.lit(r"[:\]]$"))
    )
    tokens = (
        compute_once(
            candidates.withColumn("line", _line_id()), "words", F.split("template", " ")
        )
        .select("*", F.posexplode("words").alias("position", "word"))
        .withColumn("cue", F.when(~cue.contains(WILDCARD), cue))
        .select("service", "line", "logs", "position", "word", "cue")
    )
    rarity = tokens.groupBy("word").agg(
        (F.sum("logs") <= _RARE_WORD_LOGS).alias("is_rare")
    )
    token_hash = F.xxhash64(
        position, F.when(~F.col("is_rare"), token).otherwise(WILDCARD)
    )
    hashed_tokens = join_group_aggregates(tokens, rarity, ["word"]).withColumn(
        "mark", token_hash
    )
    line_window = Window.partitionBy("line")
    context_hash = F.bit_xor("mark").over(line_window).bitwiseXOR(F.col("mark"))
    # A context with no frequent literal token cannot identify a shape, so keep it unique per line.
    is_anchor = (~F.col("is_rare") & (token != WILDCARD)).cast("int")
    unanchored_line_id = F.when(
        F.sum(is_anchor).over(line_window) == is_anchor, F.col("line")
    )
    gap = F.xxhash64(
        F.isnull("service"), "service", position, context_hash, unanchored_line_id
    )
    return hashed_tokens.select(
        "line", "logs", "position", "word", "cue", gap.alias("gap")
    )
