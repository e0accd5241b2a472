"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import os
import random

import pyarrow as pa

SYLLABLES = ["ka", "lo", "mi", "ré", "su", "ten", "ür", "vo", "za", "語"]

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "two words",
    "É ß 🙂 <|endoftext|>",
    "x" * 30_000,
]

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "rank",
        "data",
        "block",
        "words",
        "terms",
        "key",
        "doc",
        "seed",
        "item",
    ),
    *(
        "length",
        "score",
        "fingerprint",
        "kept",
        "spans",
        "part",
        "number",
        "label",
        "size",
    ),
)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(words))


def make_corpus_df(spark, texts, ids=None):
    """Build a corpus with extra columns to expose name collisions. Ids default to 0, 1, 2, ..."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_column = pa.array(["extra"] * len(texts), pa.string())
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, extra_column))
    )


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
