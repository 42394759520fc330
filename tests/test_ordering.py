"""Test blockwise running and segmented sums against a Python reference, including hot keys that span many blocks."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fitloom.operators.ordering import with_segmented_sum, with_running_sums

pytestmark = pytest.mark.usefixtures("many_partitions")

_RNG = random.Random(1)
ROWS = [
    (key, i * 7 - 900, _RNG.randint(-3, 3), key != "never" and _RNG.random() < 0.02)
    for i, key in enumerate(
        _RNG.choices(["hot", "never", None, "a", "b"], [9, 7, 2, 1, 1], k=1500)
    )
] + [("opens", 0, 2, True), ("opens", 1, 3, True), ("opens", 2, 1, False)]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        ROWS, "key string, at bigint, amount int, restart boolean"
    )


def group_rows_by_key():
    return [
        list(rows)
        for _, rows in groupby(
            sorted(ROWS, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
        )
    ]


@pytest.mark.parametrize("hot", [True, False])
def test_running_sums_and_totals(table, hot):
    result_df = with_running_sums(
        table, ["key"], ["at"], {"so_far": F.col("amount")}, hot
    )
    expected = {
        (*row, sum(r[2] for r in rows[: i + 1]), sum(r[2] for r in rows))
        for rows in group_rows_by_key()
        for i, row in enumerate(rows)
    }
    assert set(map(tuple, result_df.collect())) == expected


def test_global_row_numbering_is_distributed_across_partitions(table):
    numbered_df = with_running_sums(
        table.filter(F.col("key") == "hot"), [], [F.desc("at")], {"position": F.lit(1)}
    )
    rows = numbered_df.select(
        "at", "position", F.spark_partition_id().alias("part")
    ).collect()
    assert [row.position for row in sorted(rows, reverse=True)] == list(
        range(1, len(rows) + 1)
    )
    assert max(Counter(row.part for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize("hot", [True, False])
def test_segmented_sum_continues_across_block_boundaries(table, hot):
    expected = set()
    for rows in group_rows_by_key():
        segment_no = total = 0
        for i, row in enumerate(rows):
            segment_no, total = (
                (segment_no + 1, row[2])
                if i == 0 or row[3]
                else (segment_no, total + row[2])
            )
            expected.add((*row, segment_no, total))
    result_df = with_segmented_sum(
        table, ["key"], ["at"], "amount", F.col("restart"), hot
    )
    assert set(map(tuple, result_df.collect())) == expected
