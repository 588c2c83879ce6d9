import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import words
from tickline.llm.text import (
    WHITESPACE,
    map_texts,
    runs,
    iter_text_slices,
    get_bytes_and_offsets,
)

TEXTS = st.lists(st.text("ab é\n\t", max_size=12), min_size=1, max_size=8)


@given(TEXTS)
def test_non_whitespace_runs_match_words(texts):
    actual = runs(
        *get_bytes_and_offsets(pa.array(["cut off", *texts], pa.large_string())[1:]),
        ~WHITESPACE
    )
    expected = [
        (index, word) for index, text in enumerate(texts) for word in words(text)
    ]
    assert list(zip(actual.owners, actual.values.to_pylist(), strict=True)) == expected


@given(TEXTS)
def test_slices_respect_byte_limit_without_splitting_texts(texts):
    chunks = [chunk.to_pylist() for chunk in iter_text_slices(pa.array(texts), 10)]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= 10 for chunk in chunks
    )


def test_map_texts_sanitizes_nulls_and_invalid_utf8(table):
    # The 0xFF byte is deliberately invalid UTF-8.
    raw_df = table("bytes binary", (b"a\xffb",), (None,)).select(
        F.col("bytes").cast("string").alias("text")
    )
    result_df = raw_df.select(
        map_texts("text", lambda texts: texts.cast(pa.string()), "string")
    )
    assert [text for (text,) in result_df.collect()] == ["a\ufffdb", ""]
