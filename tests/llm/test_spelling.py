"""Test spelling variants against a brute-force pairwise comparison in Python. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import product
from os.path import commonprefix

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitloom.llm import spelling
from fitloom.llm.spelling import (
    group_variants,
    find_one_edit_pairs,
    neighbour_keys,
    extract_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def is_within_one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def runs_of(text: str | None) -> list[str]:
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force_spelling_groups(words: list[str | None]) -> list[tuple]:
    counts = {
        word: n for word, n in Counter(words).items() if len(word or "") >= 5 and n >= 3
    }
    neighbours = {
        word: sorted(
            (-n, other)
            for other, n in counts.items()
            if is_within_one_edit(word, other)
        )
        for word in counts
    }
    forms = {
        word: ranked[0][1]
        for word, ranked in neighbours.items()
        if ranked and -ranked[0][0] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(
        spelling.document_spelling_variants(spark, sample),
        spelling.VARIANT_GROUPS_SQL,
        sample,
    )


@pytest.mark.parametrize("n_symbols", [2, 3, 5])
def test_every_string_within_one_edit_is_generated_once(n_symbols):
    symbols = range(1, n_symbols + 1)

    def encode_key(word: bytes) -> int:
        return sum(
            symbol * ((n_symbols + 1) | 1) ** position
            for position, symbol in enumerate(word)
        )

    def generate_edits(word: bytes) -> set[bytes]:
        replacements = [b"", *(bytes([symbol]) for symbol in symbols)]
        return {
            word[:i] + new + word[i + n_deleted :]
            for i in range(len(word) + 1)
            for new in replacements
            for n_deleted in (0, 1)
        }

    words = [
        bytes(word) for length in range(5) for word in product(symbols, repeat=length)
    ]
    expected = sorted(
        (encode_key(word), encode_key(other))
        for word in words
        for other in generate_edits(word)
    )
    assert sorted(zip(*neighbour_keys(pa.array(words), n_symbols))) == expected


@pytest.mark.usefixtures("many_partitions")
def test_grouping_matches_brute_force_on_chains_ties_and_edge_cases(spark):
    rng = random.Random(0)
    counts = {
        "".join(rng.choices("abé😀", k=rng.randint(4, 6))): rng.choice(
            [2, 3, 3, 6, 13, 30]
        )
        for _ in range(900)
    }
    counts |= {"z" * (6 + step): 3 * 2**step for step in range(9)}
    counts |= {
        "tie-x": 3,
        "tie-￿": 6,
        "tie-😀": 6,
        "q" * 9000: 3,
        "q" * 4000 + "r" + "q" * 5000: 7,
        "": 4,
        None: 5,
    }
    words = [word for word, n in counts.items() for _ in range(n)]
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    grouped = group_variants(
        words_df.withColumns({"n": F.lit("x"), "key": F.lit(1), "form": F.lit(2)})
    )
    assert collect_sorted_rows(grouped) == brute_force_spelling_groups(words)


def test_words_with_same_reduced_key_are_compared_in_slices(spark):
    words = ["".join(letters) for letters in product("ace", repeat=5)]
    pairs = find_one_edit_pairs(
        spark.createDataFrame([(word, 1) for word in words], "word string, n bigint"),
        2,
        slice_words=20,
    )
    assert collect_sorted_rows(pairs) == sorted(
        (a, b, 1) for a in words for b in words if is_within_one_edit(a, b)
    )


def test_alphabet_size_grows_with_vocabulary_without_changing_pairs(spark):
    sizes = [
        spelling.choose_alphabet_size(dict.fromkeys(range(5, 13), 10**power))
        for power in range(2, 9)
    ]
    assert sizes == sorted(sizes) and (sizes[0], sizes[-1]) == (5, 13)

    rng = random.Random(1)
    words = {
        "".join(rng.choices("almn", k=rng.randint(3, 5))) + "x" * rng.choice([0, 40])
        for _ in range(300)
    }
    pairs = find_one_edit_pairs(
        spark.createDataFrame([(word, 1) for word in words], "word string, n bigint"),
        sizes[-1],
    )
    assert collect_sorted_rows(pairs) == sorted(
        (a, b, 1) for a in words for b in words if is_within_one_edit(a, b)
    )


def test_extracts_words_from_edge_case_documents(odd_rows, odd_documents):
    expected = Counter(
        (row[0], token)
        for row in odd_rows
        for token in runs_of(row[1])
        if len(token) >= 3
    )
    assert (
        Counter(
            collect_sorted_rows(
                extract_words(odd_documents.withColumn("word", F.lit(1)), 3)
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(no_documents):
    assert group_variants(extract_words(no_documents)).isEmpty()
    with pytest.raises(ValueError, match="more common"):
        group_variants(extract_words(no_documents), dominance=1)
