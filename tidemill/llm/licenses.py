"""Detect licenses by sentence matching.

The method follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010). It runs as a per-document projection, with no shuffle.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.binding import let
from tidemill.llm.license_rules import STANDARD_RULES, SYMBOLS, SYNONYMS, Rulebook
from tidemill.llm.words import text_or_empty
from tidemill.operators.selection import compute_once

UNKNOWN = "Unknown"

# Notices wrap their lines, so a line break ends a sentence only before an empty (comment) line.
_SENTENCE_END_PATTERN = (
    r"""[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.)["')]?\s|\n[ \t\r/*#;-]*+\n"""
)
_NON_WORD_PATTERN = r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++"


def scan_licenses(
    docs: DataFrame,
    rulebook: Rulebook = STANDARD_RULES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the ``licenses`` detected in its text, in order of first appearance.

    ``sentence_ids`` lists the legal sentences found, with ``Unknown`` for those not in the
    rulebook. ``unmatched_ids`` lists those that no rule matched, which should be reviewed manually.

    Every row gets a result, regardless of its id. For null and empty texts all three lists are
    empty. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """

    def passes_prefilter(text: Column) -> Column:
        if rulebook.stems is None:
            return F.lit(True)
        return _contains_any(text, [*rulebook.keywords, *rulebook.stems])

    df = docs.select(
        F.col(id_column).alias("id"), F.lower(text_or_empty(text_column)).alias("text")
    )
    candidate_text = F.when(passes_prefilter(F.col("text")), F.col("text")).otherwise(
        ""
    )
    sentences = F.filter(
        F.split(candidate_text, _SENTENCE_END_PATTERN), passes_prefilter
    )
    ids_per_sentence = F.transform(
        sentences, lambda sentence: _classify_sentence(sentence, rulebook)
    )
    df = compute_once(df, "sentence_ids", F.flatten(ids_per_sentence))
    df = compute_once(df, "reduced", _apply_rules(F.col("sentence_ids"), rulebook))
    return df.select(
        F.col("id").alias(id_column),
        F.array_distinct(F.regexp_extract_all("reduced", F.lit(r"\[(.*?)\]"))).alias(
            "licenses"
        ),
        "sentence_ids",
        F.regexp_extract_all("reduced", F.lit("<(.*?)>")).alias("unmatched_ids"),
    )


def normalize(sentence: Column) -> Column:
    """Strip punctuation from a lower-case sentence and canonicalize the spelling of legal terms."""
    for pattern, replacement in SYMBOLS:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    sentence = F.trim(F.regexp_replace(sentence, _NON_WORD_PATTERN, " "))
    for pattern, replacement in SYNONYMS:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, substrings), F.lit(False))


def _classify_sentence(sentence: Column, rulebook: Rulebook) -> Column:
    """Return a raw sentence's identifiers, or ``Unknown`` if it has none but contains a keyword."""
    matched_ids = let(
        normalize(sentence), lambda normalized: _look_up(normalized, rulebook)
    )
    variants = F.array(sentence, F.regexp_replace(sentence, _NON_WORD_PATTERN, " "))
    has_keyword = F.exists(
        variants, lambda text: _contains_any(text, rulebook.keywords)
    )
    return let(
        matched_ids,
        lambda ids: F.when(
            (F.size(ids) == 0) & has_keyword, F.lit([UNKNOWN])
        ).otherwise(ids),
    )


def _look_up(sentence: Column, rulebook: Rulebook) -> Column:
    """Return the identifiers of the patterns that match a sentence, ordered by position.

    Lines without a full stop are read as one sentence, so several patterns may match.
    """
    matches = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"(?<!\S)(?:{pattern})(?!\S)"), 0).alias(
                "position"
            ),
            F.lit(sentence_id).alias("id"),
        )
        for sentence_id, pattern in rulebook.sentences.items()
    ]
    return F.sort_array(F.filter(F.array(*matches), lambda match: match.position > 0))[
        "id"
    ]


def _apply_rules(sentence_ids: Column, rulebook: Rulebook) -> Column:
    """Serialize the ids as ``<A><B><C>`` and replace each rule's matches with ``[name]``."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for license_name, steps in rulebook.rules:
        pattern = "".join(map(_step_pattern, steps.split()))
        sequence = F.regexp_replace(sequence, pattern, re.escape(f"[{license_name}]"))
    return F.when(F.size(sentence_ids) > 0, sequence).otherwise("")


def _step_pattern(step: str) -> str:
    alternatives = "|".join(map(re.escape, step.removesuffix("?").split("|")))
    return f"(?:<(?:{alternatives})>){'?' if step.endswith('?') else ''}"
