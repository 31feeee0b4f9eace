import hashlib
import os
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leaselake.llm import bpe, queries
from leaselake.llm.bpe_tables import Encoder
from tests.support import values


def get_tokenizer_path(name: str = bpe.DEFAULT_TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(spark, f"file://{get_tokenizer_path()}")


@pytest.fixture(scope="module")
def agrees(vocabulary, tokenizer):
    encoder = Encoder(vocabulary)

    def assert_matches_reference(text: str) -> None:
        token_ids = np.frombuffer(encoder.encode(text), "<u4")
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert vocabulary.decode(token_ids) == text

    return assert_matches_reference


@settings(max_examples=400, deadline=None, database=None)
@given(text=st.text() | st.text("aab=-. \n'stl0", max_size=80))
def test_encoding_matches_reference_for_arbitrary_text(agrees, text):
    agrees(text)


def test_character_classes_match_reference_across_unicode_planes(agrees):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 5),
        *range(0xE000, 0x40000, 5),
    ]
    agrees("".join(f"{chr(code_point)}'s " for code_point in code_points))


@pytest.mark.parametrize("unit", ["a", "ab", "=", " ", "0", "-=", "é"])
def test_encoding_matches_reference_for_very_long_pretoken(agrees, unit):
    agrees(unit * 50_001)


def test_decoding_matches_reference_for_edge_case_ids(spark, vocabulary, tokenizer):
    sequences = [[127, 32, 172, 253], [50256, 60000, 10], None, [None, -1, 32]]
    df = spark.createDataFrame(
        list(enumerate(sequences)), "at int, token_ids array<int>"
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences[:2]
    ]
    assert values(bpe.decode(df, vocabulary), "at", "decoded") == [
        *enumerate([*expected, "", "A"])
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(spark, get_tokenizer_path("word_bpe_49k.json"))
