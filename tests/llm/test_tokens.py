import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, get_tokenizer_path
from tickline.llm.tokens import Encoder, ids_crc32, token_ids

FRAGMENTS = [*"  \n\t\u00a0\u0085\u2003\x1caà中'1.", "  ", "the", "'s", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module")
def encoders() -> tuple[Encoder, Tokenizer]:
    return Encoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    ), Tokenizer.from_file(get_tokenizer_path())


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_distinct_words_matches_full_text_tokenization(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.large_string())).to_pylist() == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_and_checksums_for_edge_case_texts(docs, name):
    ids_col = token_ids("text", 7, get_tokenizer_path(name))
    expected = [[*ids, 7] for ids in reference_token_ids(EDGE_CASE_TEXTS, name)]
    actual = (
        docs(*enumerate(EDGE_CASE_TEXTS)).select(ids_col, ids_crc32(ids_col)).collect()
    )
    assert actual == [
        (ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))) for ids in expected
    ]
