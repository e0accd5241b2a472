"""Tests for cross-entropy difference scoring against pure-Python reference n-gram models."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, prose
from tests.support import collect_dicts, values
from tidemill.llm.cross_entropy import NgramSettings, cross_entropy_difference

TARGET_TEXTS = [
    "The cat sat on the mat.",
    "the dog sat on the cat, the end",
    "A dog sat. A cat sat.",
]


def brute_force_token_differences(texts, is_target, settings):
    """Yield each text's per-token loss differences, using leave-one-out n-gram counts."""
    tokenized = [re.findall(r"\w+|[^ \t\n\w]+", (text or "").lower()) for text in texts]
    target_counts = Counter(
        token
        for tokens, in_target in zip(tokenized, is_target)
        if in_target
        for token in tokens
    )
    vocab = {token for token, n in target_counts.items() if n >= settings.min_count}
    docs = [
        [token if token in vocab else "?" for token in tokens] + ["$"]
        for tokens in tokenized
    ]
    scale = sum(len(doc) for doc, in_target in zip(docs, is_target) if in_target) / sum(
        map(len, docs)
    )

    def extract_ngrams(doc, n):
        padded = ["$"] * (n - 1) + doc
        return [tuple(padded[i : i + n]) for i in range(len(doc))]

    def compute_losses(doc, train_docs, weight):
        probabilities = [1 / (len(vocab) + 2)] * len(doc)
        for n in range(1, settings.order + 1):
            counts = Counter(
                ngram
                for train_doc in train_docs
                for ngram in extract_ngrams(train_doc, n)
            )
            context_counts = Counter(ngram[:-1] for ngram in counts.elements())
            prior = len(vocab) + 2 if n == 1 else settings.prior
            probabilities = [
                (weight * counts[ngram] + prior * lower_order_prob)
                / (weight * context_counts[ngram[:-1]] + prior)
                for ngram, lower_order_prob in zip(
                    extract_ngrams(doc, n), probabilities
                )
            ]
        return [-math.log2(probability) for probability in probabilities]

    for doc_id, doc in enumerate(docs):
        train_ids = [i for i in range(len(docs)) if i != doc_id]
        target_losses = compute_losses(
            doc, [docs[i] for i in train_ids if is_target[i]], 1
        )
        background_losses = compute_losses(doc, [docs[i] for i in train_ids], scale)
        yield [a - b for a, b in zip(target_losses, background_losses)]


@pytest.mark.parametrize(
    ("settings", "fan_out"),
    [(NgramSettings(2, 3, 2.0), 100), (NgramSettings(3, 2, 0.5), 3)],
)
def test_token_differences_match_brute_force(spark, settings, fan_out):
    texts = [
        *TARGET_TEXTS,
        "the cat sat on the dog.",
        *EDGE_CASE_TEXTS,
        *(prose(n % 9) for n in range(12)),
    ]
    is_target = F.when(F.col("doc_id") < 3, True)
    result = cross_entropy_difference(
        make_corpus_df(spark, texts),
        is_target,
        settings,
        block_bytes=2_000,
        fan_out=fan_out,
    )
    actual = collect_dicts(result.sort("doc_id"))

    expected = brute_force_token_differences(
        texts, [doc_id < 3 for doc_id in range(len(texts))], settings
    )
    for row, differences in zip(actual, expected, strict=True):
        assert row["token_differences"] == pytest.approx(differences, abs=1e-5)
        assert row["score"] == pytest.approx(sum(differences) / row["n_tokens"])
    assert actual[3]["score"] < 0 < min(row["score"] for row in actual[-12:])


@pytest.mark.parametrize("order", [2, 3])
def test_word_seen_twice_stays_in_vocabulary_for_large_target(spark, order):
    # Each text occurs twice, and the vocabulary is too large to pack three token ids into one key.
    n_texts, n_words = 2_200, 1_000
    first_word = F.col("id") % n_texts * n_words
    text_col = F.array_join(
        F.sequence(first_word, first_word + n_words - 1).cast("array<string>"), " "
    )
    target_df = spark.range(2 * n_texts).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    probe_df = make_corpus_df(spark, ["5 6 7", "x y z"], [-2, -1]).select(
        "doc_id", "text"
    )
    settings = NgramSettings(order)
    result = cross_entropy_difference(
        target_df.union(probe_df), F.col("doc_id") >= 0, settings
    )
    in_vocab_bits, oov_bits, *target_bits = (
        row[1] for row in values(result, "doc_id", "target_bits")
    )

    def compute_loss(unigram_count, *higher_order_counts):
        probability = (unigram_count + 1) / (
            2 * n_texts * (n_words + 1) + n_texts * n_words + 2
        )
        for ngram_count, context_count in higher_order_counts[: order - 1]:
            probability = (ngram_count + settings.prior * probability) / (
                context_count + settings.prior
            )
        return -math.log2(probability)

    start = (0, 2 * n_texts)
    seen = (2, 2)
    unseen = (0, 2)
    counts = [
        (2, start, start),
        (2, seen, (0, 0)),
        (2, seen, seen),
        (2 * n_texts, unseen, unseen),
    ]
    assert in_vocab_bits < oov_bits
    assert in_vocab_bits == pytest.approx(
        sum(compute_loss(*token_counts) for token_counts in counts) / 4, rel=1e-12
    )
    assert target_bits == pytest.approx([target_bits[0]] * 2 * n_texts, rel=1e-12)


def test_scores_are_zero_without_target_documents(spark):
    docs = make_corpus_df(spark, ["a b", "a b", None], [1, 1, None])
    actual = values(
        cross_entropy_difference(docs, F.lit(False)), "doc_id", "n_tokens", "score"
    )
    assert actual == [(None, 1, 0), (1, 3, 0), (1, 3, 0)]


def test_handles_corpus_of_null_and_blank_texts(spark):
    result = cross_entropy_difference(
        make_corpus_df(spark, [None, "", " "]), F.lit(True)
    )
    assert values(result, "n_tokens", "score") == [(1, 0)] * 3


def test_empty_input(spark):
    assert cross_entropy_difference(make_corpus_df(spark, []), F.lit(True)).isEmpty()


@pytest.mark.parametrize("choice", [{"order": 4}, {"min_count": 0}, {"prior": 0}])
def test_rejects_invalid_settings(choice):
    with pytest.raises(ValueError):
        NgramSettings(**choice)
