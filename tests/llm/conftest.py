"""Fixtures and helpers for the corpus job tests. All text is synthetic."""

import os
import random

import pytest
import xxhash

from fitloom.llm import pieces

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_SYLLABLES = (
    "an",
    "ble",
    "co",
    "der",
    "en",
    "é",
    "ing",
    "lo",
    "ment",
    "on",
    "ra",
    "sch",
    "th",
    "ü",
    "ver",
    "ze",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, text = random.Random(seed), ""
    while n_words > 0:
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(min(n_words, rng.randint(4, 14)))
        ]
        text += " ".join(words).capitalize() + "." + rng.choice("    \n")
        n_words -= len(words)
    return text.strip()


def spark_hash(*fields: str | bytes) -> int:
    """Compute Spark's ``xxhash64`` of ``fields``. Numbers must be passed as little-endian bytes."""
    digest = 42
    for field in fields:
        digest = xxhash.xxh64_intdigest(
            field.encode() if isinstance(field, str) else field, digest
        )
    return digest - (digest >> 63 << 64)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge-case document rows: nulls in every column, empty and very long texts, ties and a duplicate row."""
    rows = [
        (
            10 + i,
            generate_text(i, 5 + 7 * i),
            "en" if i % 3 else "de",
            f"src{i % 4}",
            40 * i,
        )
        for i in range(30)
    ]
    return [
        *rows,
        rows[3],
        (-(1 << 62), rows[5][1], "en", "src0", 200),
        (1, None, "en", "src1", None),
        (2, "", None, "src1", 0),
        (3, " \t\r\n\x0b\x0c", "fr", None, 6),
        (4, "One", "fr", None, 3),
        (5, "ÉTÉ 😀 a\x00b c 漢字", "fr", "Ünï", 17),
        (6, generate_text(99, 60_000), "en", "src2", 400_000),
        (None, "A text without an id.", None, None, None),
    ]


@pytest.fixture
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS_SCHEMA)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
