"""Convert conversations with any number of speakers into one training example per speaker."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.words import text_or_empty
from tidemill.operators.selection import compute_once
from tidemill.operators.skew import join_group_aggregates
from tidemill.scratch import materialize_to_scratch

TURNS_PER_PART = 256
SYSTEM = "system"


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens that delimit a message. Defaults to the ChatML format."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape special tokens in ``text`` so that it cannot inject additional messages."""
        for token in (self.start, self.end):
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
        return text


def render_perspectives(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    speaker_column: str = "role",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation (``conv_id``, ``turn``, speaker, ``text``) once per participant.

    For each ``perspective``, that speaker takes the assistant role and all others become named
    users. System messages keep their role. ``loss_spans`` is the loss mask: zero-based, half-open
    character ranges of ``text`` covering the assistant's content, including the end token.
    ``turn_mask`` is the equivalent per-message mask.

    Conversations are rendered in parts of ``turns_per_part`` turn numbers, so most have one part.
    Parts with far more rows than that are split into slices. Concatenating the texts in ``part``
    and ``slice`` order, nulls last, reconstructs the full conversation.

    Null text is treated as empty. A null or blank speaker is an unnamed user, not a participant.
    Conversations without participants produce no rows. Null turn numbers sort last. Ties,
    including duplicate rows, are all kept in a deterministic order. Null IDs form one conversation.
    Text is never truncated, other columns are ignored, and empty input produces empty output.
    """
    speaker = F.nullif(F.trim(F.col(speaker_column).cast("string")), F.lit(""))
    turn = F.col("turn").cast("long")
    messages_df = turns_df.select(
        "conv_id",
        F.call_function("div", turn, F.lit(turns_per_part)).alias("part"),
        turn.alias("turn"),
        F.xxhash64(speaker, text_or_empty("text")).alias("tie"),
        speaker.alias("speaker"),
        template.defuse(text_or_empty("text")).alias("content"),
    )
    messages_df = _split_oversized_parts(messages_df, turns_per_part)
    slice_key = F.struct("conv_id", "part", "slice").alias("place")
    message = F.struct(
        F.isnull("turn").alias("is_last"), "turn", "tie", "speaker", "content"
    )
    parts_df = messages_df.groupBy(slice_key).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )

    participants_df = messages_df.filter(F.col("speaker") != SYSTEM).select(
        "conv_id", F.col("speaker").alias("perspective")
    )
    slices_df = messages_df.select("conv_id", "part", "slice").distinct()
    perspectives_df = join_group_aggregates(
        slices_df, participants_df.distinct(), ["conv_id"]
    ).select(slice_key, "perspective")
    return _render(parts_df.join(perspectives_df, "place"), template)


def _split_oversized_parts(messages_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split oversized parts by turn number, then within each turn by tiebreaker hash range."""
    counts_df = messages_df.groupBy("conv_id", "part").count()
    oversized_df = materialize_to_scratch(
        counts_df.filter(F.col("count") > 2 * turns_per_part), "overfull-parts"
    )
    if oversized_df.isEmpty():
        return messages_df.withColumn("slice", F.lit(0).cast("long"))
    buckets_per_turn = F.ceil(F.col("count") / turns_per_part)
    bucket = F.least(
        F.floor((F.col("tie") / 2.0**64 + 0.5) * buckets_per_turn), buckets_per_turn - 1
    )
    slice_id = (
        F.coalesce(F.col("turn") % turns_per_part, F.lit(0)) * buckets_per_turn + bucket
    )
    joined_df = join_group_aggregates(
        messages_df, oversized_df, ["conv_id", "part"], "left"
    )
    return joined_df.withColumn("slice", F.coalesce(slice_id, F.lit(0))).drop("count")


def _render(perspectives_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_message(message: Column) -> Column:
        is_assistant = message.speaker.eqNullSafe(F.col("perspective"))
        name = template.defuse(F.regexp_replace(message.speaker, r"\s+", "_"))
        role = (
            F.when(is_assistant, "assistant")
            .when(message.speaker == SYSTEM, SYSTEM)
            .otherwise(F.concat_ws(" name=", F.lit("user"), name))
        )
        return F.struct(
            is_assistant.alias("is_own"),
            F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
            F.concat(message.content, F.lit(template.end)).alias("body"),
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + F.length(message.head)
        end = start + F.length(message.body)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(message.is_own, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((end + 1).alias("position"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_state = F.struct(
        F.lit(0).cast("long").alias("position"), empty_spans.alias("spans")
    )
    lines = F.transform(
        "frames", lambda message: F.concat(message.head, message.body, F.lit("\n"))
    )
    return compute_once(
        perspectives_df, "frames", F.transform("messages", format_message)
    ).select(
        "place.conv_id",
        "perspective",
        "place.part",
        "place.slice",
        F.array_join(lines, "").alias("text"),
        F.aggregate(
            "frames", initial_state, accumulate_spans, lambda acc: acc.spans
        ).alias("loss_spans"),
        F.col("frames.is_own").alias("turn_mask"),
    )
