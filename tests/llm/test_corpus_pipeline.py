"""End-to-end tests that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.support import read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_stage_outputs_on_sample_data(spark, sample, piece_model, tmp_path):
    encoded = corpus_pipeline.run(spark, sample, str(tmp_path)).toArrow().to_pylist()
    filtered, deduplicated, mixed = (
        pq.read_table(tmp_path / "version-000000" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    documents = {row["doc_id"]: row for row in read_table_rows(sample, "documents")}
    assert all(
        row == documents[row["doc_id"]] for row in (*filtered, *deduplicated, *mixed)
    )

    filtered_ids = {row["doc_id"] for row in filtered}
    labels = read_table_rows(sample, "labels")
    assert (
        np.mean(
            [(label["doc_id"] in filtered_ids) == label["quality"] for label in labels]
        )
        > 0.98
    )
    assert (
        {row["doc_id"] for row in mixed}
        <= {row["doc_id"] for row in deduplicated}
        < filtered_ids
    )
    assert (
        len(deduplicated)
        == len({row["text"] for row in deduplicated})
        < len({row["text"] for row in filtered})
    )
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert words_after / words_before == pytest.approx(1.5, rel=0.03)
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    decoded = Counter(
        (row["doc_id"], tokenizer.decode(row["token_ids"])) for row in encoded
    )
    assert decoded == Counter((row["doc_id"], row["text"]) for row in mixed)


@pytest.mark.parametrize("documents", ["odd_documents", "no_documents"])
def test_handles_edge_case_and_empty_tables(spark, request, tmp_path, documents):
    docs_df = request.getfixturevalue(documents).withColumns(
        {"score": F.lit("mine"), "copies": F.lit("mine")}
    )
    docs_df.coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(rows) == (documents == "odd_documents")
    assert all(
        row.round_trip is not False and row.score == row.copies == "mine"
        for row in rows
    )
