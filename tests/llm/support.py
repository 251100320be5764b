"""Synthetic texts and helpers for the corpus operator tests."""

import os
import random
import re

import pyarrow.parquet as pq

from fieldmark.llm.tables import SCHEMAS
from fieldmark.sources.tables import get_table_path
from tests.support import build_arrow_table

# Synthetic edge cases for text operators: null, empty, blank, unusual whitespace, non-BMP and combining characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS\n",
    "no\u00a0break\u2028here\x1c or\x85 here",
    "ÉCOLE école ΟΔΟΣ İstanbul e\u0301 \u0301x",
    "😀 👩‍👩‍👧 日本語のテキスト。次の文！",
    "nul\x00byte it's 1234 <|endoftext|> \\ back",
]

_COMMON_WORDS = (
    "the of and to a in is it that for on with as was by at be this are or".split()
)


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, common_words: list[str] = _COMMON_WORDS
) -> str:
    """Generate random sentences in which about 40% of the words come from `common_words`."""
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(common_words)
            if rng.random() < 0.4
            else "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(3, 8)))
        )
        for _ in range(n_words)
    ]
    return " ".join(f"{word}." if rng.random() < 0.08 else word for word in tokens)


def get_tokenizer_path(name: str) -> str:
    """Return the path to a tokenizer vocabulary file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_corpus(corpus_dir, **tables: list) -> str:
    """Write all corpus tables as Parquet, leaving unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(corpus_dir), name),
        )
    return str(corpus_dir)
