"""Test the quality discriminant against the reference formula and on held-out documents."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fitloom.llm import quality
from tests.llm.conftest import generate_text, spark_hash
from tests.support import collect_sorted_rows, read_table_rows

EXAMPLES_SCHEMA = "text_statistics array<double>, quality int"


@pytest.fixture(scope="module")
def model(spark):
    # Positive examples are synthetic prose; negatives are copies corrupted with symbols or converted to uppercase.
    rows = [(generate_text(seed, 20 + 5 * seed), 1) for seed in range(60)]
    rows += [
        (text.replace(" ", "### ") if i % 2 else text.upper(), 0)
        for i, (text, _) in enumerate(rows[:30])
    ]
    return quality.fit_discriminant(
        quality.with_text_statistics(
            spark.createDataFrame(rows, "text string, quality int")
        )
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, large_sample, tmp_path
):
    labels = read_table_rows(large_sample, "labels")
    scored = {
        row.doc_id: row
        for row in quality.document_quality(spark, large_sample).collect()
    }
    assert len(scored) == len(read_table_rows(large_sample, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored.items()
    )
    held_out = [label for label in labels if scored[label["doc_id"]].held_out]
    for value in (0, 1):
        is_correct = [
            scored[label["doc_id"]].predicted == value
            for label in held_out
            if label["quality"] == value
        ]
        assert np.mean(is_correct) > 0.98

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{large_sample}/documents.parquet", tmp_path)
    rescored = quality.document_quality(spark, str(tmp_path)).collect()
    assert [row.score for row in rescored] == pytest.approx(
        [scored[row.doc_id].score for row in rescored]
    )


def test_scores_match_gaussian_posterior(spark, many_partitions):
    rng = np.random.default_rng(0)
    n_features = quality.N_STATISTICS
    shrinkage = 0.2
    classes = [
        rng.normal(0.2, 1.2, (100, n_features)),
        rng.normal(0, 1, (300, n_features)),
    ]
    rows = [
        (row.tolist(), label)
        for label, examples in enumerate(classes)
        for row in examples
    ]
    examples = spark.createDataFrame(
        [*rows, ([9.0] * n_features, None), ([9.0] * n_features, 7)], EXAMPLES_SCHEMA
    )
    scatters = [np.cov(samples.T, bias=True) * len(samples) for samples in classes]
    points, densities = np.vstack(classes), []
    for samples, scatter in zip(classes, scatters):
        blended = (scatter + n_features * sum(scatters) / 400) / (
            len(samples) + n_features
        )
        covariance = (1 - shrinkage) * blended + shrinkage * np.diag(points.var(axis=0))
        offsets = points - samples.mean(axis=0)
        exponents = np.einsum(
            "ij,jk,ik->i", offsets, np.linalg.inv(covariance), offsets
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-exponents / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    fitted = quality.fit_discriminant(examples, shrinkage)
    assert fitted.posterior(points) == pytest.approx(densities[1] / sum(densities))


def test_drops_long_text_with_trailing_junk(spark, model):
    clean, junk = generate_text(100, 400), generate_text(101, 400).replace(" ", "### ")
    docs = spark.createDataFrame(
        [(1, clean), (2, clean + junk)], "doc_id int, text string"
    )
    docs = docs.withColumns({"score": F.lit("mine"), "document": F.lit(3)})
    assert collect_sorted_rows(quality.drop_low_quality(docs, model)) == [
        (1, clean, "mine", 3)
    ]


def test_footer_or_trailing_word_does_not_inflate_ratio_features():
    def compute_ratios(text: str) -> dict[str, float]:
        statistics = quality.text_statistics(text, quality._build_char_class_table())
        return dict(
            zip(
                quality.RATIO_FEATURES,
                np.sin(statistics[len(quality.LENGTH_FEATURES) :]) ** 2,
            )
        )

    heading = "Notes on the river walk, written down in May."
    body = "We set out early. The path was dry."
    with_footer = compute_ratios(f"{heading}\n{body}\n{heading}")
    repetitive = compute_ratios(f"{heading}\n" * 30)
    assert with_footer["repeated_lines"] == with_footer["repeated_word_triples"] == 0
    assert min(repetitive["repeated_lines"], repetitive["repeated_word_triples"]) > 0.8
    assert (
        compute_ratios(f"{body} Bye")["unfinished_sentences"]
        < 0.05
        < compute_ratios(body.replace(".", ""))["unfinished_sentences"]
    )


def test_scores_edge_case_rows(odd_documents, odd_rows, model):
    rows = model.transform(
        quality.with_text_statistics(odd_documents.withColumn("score", F.lit("old")))
    ).collect()
    assert len(rows) == len(odd_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([1, 1], 0.75), ([0], 1 / 3), ([0, 1], 0.5)]
)
def test_falls_back_to_prior_with_too_few_examples(spark, labels, score):
    examples = spark.createDataFrame(
        [([1.0] * quality.N_STATISTICS, label) for label in labels], EXAMPLES_SCHEMA
    )
    fitted = quality.fit_discriminant(examples.coalesce(1))
    assert fitted.posterior(np.ones((1, quality.N_STATISTICS))) == pytest.approx(
        [score]
    )


def test_empty_table(no_documents, model):
    assert quality.drop_low_quality(no_documents, model).collect() == []


@pytest.mark.parametrize("max_examples", [12, 1000])
def test_fit_on_sampled_labels_matches_reference_moments(
    spark, odd_documents, odd_rows, max_examples
):
    label_by_id = {doc_id: doc_id % 2 for doc_id in range(1, 35)}
    labels = spark.createDataFrame(
        [*label_by_id.items(), (None, 1), (36, None), (37, 2)],
        "doc_id bigint, quality int",
    )
    sampled_ids = sorted(
        label_by_id, key=lambda doc_id: spark_hash(doc_id.to_bytes(8, "little"))
    )[:max_examples]
    moments = np.zeros((2, quality.N_STATISTICS + 1, quality.N_STATISTICS + 1))
    for doc_id, text, *_ in odd_rows:
        if doc_id in sampled_ids:
            row = np.r_[
                1,
                quality.text_statistics(text or "", quality._build_char_class_table()),
            ]
            moments[label_by_id[doc_id]] += np.outer(row, row)
    expected = quality.discriminant_from_moments(moments, quality.SHRINKAGE)
    model = quality.fit_on_labelled_texts(
        odd_documents.withColumn("quality", F.lit("mine")), labels, max_examples
    )
    assert model.means == pytest.approx(
        expected.means
    ) and model.log_weights == pytest.approx(expected.log_weights)
