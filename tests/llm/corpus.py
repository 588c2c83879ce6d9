"""Test corpus helpers. All texts and languages defined here are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.support import get_data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka to mi ra nu se ho ya".split(),
    "bb": "sch ung ei ver ach tz kö pf".split(),
    "cc": "ра но ще ви ду ля".split(),
}


def prose(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "1 2 3 ... 4",
    "a\x00b \x1c c\u00a0d\u2003 e\u0085 f \u3000",
    "ÄÖÜ İstanbul 中文字 😀 😀 😀 e\u0301",
    "  it's  we'll \n\n  x \n<|endoftext|>  <|endoftext|>y   ",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "ho " * 500,
    prose(1, 200_000),
]

# Includes null ids, an exact duplicate row, and one id with two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, None),
    (3, "one"),
    (4, "another text"),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_test_rows(
    table_name: str, *columns: str, size: str = "sf0.001"
) -> list[tuple]:
    rows = pq.read_table(
        Path(get_data_dir(size)) / f"{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
