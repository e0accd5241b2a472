"""Test that the caching encoder produces the same token IDs as the tokenizers library."""

import json
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, tokenizer_path
from tidemill.llm.tokens import Encoder

# Whitespace variants, combining marks, contractions and letters with context-dependent casing.
EDGE_CASE_FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000.,!'\u0301\u030c09",
    *(
        "  ",
        "'s",
        "'ll",
        "J",
        "e",
        "the",
        "The",
        "Σ",
        "İ",
        "é",
        "語",
        "🙂",
        "<|endoftext|>",
    ),
]


@pytest.mark.parametrize(
    ("name", "changes", "splits_words"),
    [
        ("word_bpe_49k.json", {}, True),
        ("byte_bpe_50k.json", {}, True),
        (
            "byte_bpe_50k.json",
            {"normalizer": {"type": "Prepend", "prepend": "_"}},
            False,
        ),
    ],
)
def test_token_ids_match_library_regardless_of_cache_state(name, changes, splits_words):
    tokenizer_json = json.dumps(
        json.loads(Path(tokenizer_path(name)).read_bytes()) | changes
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, capacity=400)
    assert encoder.splits_words == splits_words

    rng = random.Random(5)
    batches = [
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(150)
        ]
        for _ in range(8)
    ]
    for texts in [[], [""], EDGE_CASE_TEXTS, *batches]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
