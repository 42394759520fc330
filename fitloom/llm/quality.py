"""Document quality scoring with regularized quadratic discriminant analysis (QDA).

Each text is reduced to a few features, transformed to be roughly normal: log for lengths and arcsine square root for
ratios. Each class is modeled as one Gaussian, with covariance shrinkage to keep it invertible even when examples are
few or nearly identical. The score is the posterior probability of the good class, computed from the difference of the
two log densities. Mahalanobis distances use Cholesky factors that are computed once, at fit time.

Fitting is a distributed sum of moments over all labeled rows, and scoring is map-only. Text is never shuffled.
"""

import sys
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import sum_batches, to_list_array, to_matrix
from fitloom.operators.skew import broadcast_if_small, repartition_small_scan
from fitloom.storage import ensure_checkpoint_dir

LENGTH_FEATURES = ("characters", "word_length")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_triples",
    "repeated_lines",
    "unfinished_sentences",
)
N_STATISTICS = len(LENGTH_FEATURES) + len(RATIO_FEATURES)
SHRINKAGE = 0.1
MAX_EXAMPLES = 100_000
_PUNCTUATION = ".,;:?'\"()-’“”、。"
_SENTENCE_TERMINATORS = tuple('.?!"”。')
_CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL, _OTHER = range(5)
_MIN_VARIANCE = 1e-3
# Additive smoothing: pseudo-counts of ordinary prose added to every text, so very short texts are weak evidence.
_PLAIN_WORDS, _PLAIN_CHARS = 10, 60
# About one sentence of repetition, such as a heading or refrain, is not penalized even if it dominates a short text.
_FREE_REPEATED_WORDS = 20
_FREE_REPEATED_CHARS = 120


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class. Lowercase letters and whitespace map to ``_OTHER``."""

    def classify_char(char: str) -> int:
        category = unicodedata.category(char)
        if category[0] in "LM" or char.isspace():
            return _CAPITAL if category == "Lu" else _OTHER
        return (
            _DIGIT
            if category[0] == "N"
            else _SENTENCE_MARK if char in _PUNCTUATION else _SYMBOL
        )

    char_classes = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    # Higher Unicode planes contain no letters or digits.
    char_classes[:0x40000] = [
        classify_char(chr(code_point)) for code_point in range(0x40000)
    ]
    return char_classes


def text_statistics(text: str, char_classes: np.ndarray) -> np.ndarray:
    """Compute the transformed features of a text, ordered as ``LENGTH_FEATURES`` followed by ``RATIO_FEATURES``.

    Long texts are not truncated: all words and trigrams are held in memory, taking about 50 times the text's size.
    """
    class_counts = np.bincount(
        char_classes[np.frombuffer(text.encode("utf-32-le"), np.uint32)],
        minlength=_OTHER,
    )
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    unterminated_lines = [
        line for line in lines if not line.endswith(_SENTENCE_TERMINATORS)
    ]
    word_counts = Counter(words)
    trigrams = set(zip(words, words[1:], words[2:]))
    n_words = len(words) + _PLAIN_WORDS
    n_chars = len(text) + _PLAIN_CHARS
    lengths = [n_chars, n_chars / n_words]
    ratios = [
        *(class_counts[:_OTHER] / n_chars),
        (len(words) - len(word_counts)) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        max(len(words) - 2 - len(trigrams) - _FREE_REPEATED_WORDS, 0) / n_words,
        max(sum(map(len, lines)) - sum(map(len, set(lines))) - _FREE_REPEATED_CHARS, 0)
        / n_chars,
        sum(
            len(line) - 1 - max(map(line.rfind, _SENTENCE_TERMINATORS))
            for line in unterminated_lines
        )
        / n_chars,
    ]
    return np.concatenate([np.log(lengths), np.arcsin(np.sqrt(ratios))])


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``text_statistics`` feature column, computed from ``text`` alone. Null text is treated as empty."""
    char_classes = _build_char_class_table()

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(text.as_py() or "", char_classes) for text in texts]
        return to_list_array(np.reshape(rows, (len(texts), N_STATISTICS)))

    return docs.withColumn(
        "text_statistics", extract_features(F.col("text").cast("string"))
    )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Binary QDA model with a per-class mean, inverse Cholesky factor, and log prior minus half the log determinant."""

    means: np.ndarray
    inverse_factors: np.ndarray
    log_weights: np.ndarray

    def posterior(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a feature matrix."""
        log_joint_bad, log_joint_good = (
            log_weight
            - 0.5
            * np.square(np.einsum("ij,kj->ik", features - mean, inverse_factor)).sum(
                axis=1
            )
            for mean, inverse_factor, log_weight in zip(
                self.means, self.inverse_factors, self.log_weights
            )
        )
        return np.exp(-np.logaddexp(0.0, log_joint_bad - log_joint_good))

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) to rows with ``text_statistics``.

        Every row is scored, and identical texts get identical scores. Existing columns with these names are replaced.
        """

        @F.arrow_udf("double")
        def posterior_udf(features: pa.Array) -> pa.Array:
            return pa.array(self.posterior(to_matrix(features, N_STATISTICS)))

        # Marked nondeterministic so Spark evaluates the UDF once, not in every filter or column that uses the score.
        scored_df = features_df.withColumn(
            "score", posterior_udf.asNondeterministic()("text_statistics")
        )
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_discriminant(
    examples: DataFrame, shrinkage: float = SHRINKAGE
) -> QuadraticDiscriminant:
    """Fit the model on all rows with ``text_statistics`` whose ``quality`` is 0 or 1. Rows are not deduplicated.

    Each class covariance is blended with the pooled covariance, weighted as one example per feature, and then shrunk
    by ``shrinkage`` toward the diagonal of the overall covariance. If either class has no examples, every text is
    scored with the smoothed fraction of good examples, which is 0.5 for an empty training set.
    """

    def compute_class_moments(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.c_[
            np.ones(batch.num_rows), to_matrix(batch["text_statistics"], N_STATISTICS)
        ]
        is_good = batch["quality"].to_numpy() == 1
        return np.stack(
            [rows[~is_good].T @ rows[~is_good], rows[is_good].T @ rows[is_good]]
        )

    shape = (2, N_STATISTICS + 1, N_STATISTICS + 1)
    labeled_df = examples.filter(F.col("quality").isin(0, 1)).select(
        "text_statistics", "quality"
    )
    moments = sum_batches(labeled_df, compute_class_moments)
    return discriminant_from_moments(
        np.zeros(shape) if moments is None else moments.reshape(shape), shrinkage
    )


def fit_on_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    shrinkage: float = SHRINKAGE,
) -> QuadraticDiscriminant:
    """Fit on at most ``max_examples`` labels, sampled by a hash of ``doc_id``. Only their texts are featurized.

    Labels with a null id, or whose ``quality`` is neither 0 nor 1, are excluded. With the default limit the labels
    are broadcast, so no text is shuffled regardless of corpus size.
    """
    valid_df = labels.select("doc_id", "quality").filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sample_df, _ = broadcast_if_small(
        valid_df.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_examples)
    )
    return fit_discriminant(
        with_text_statistics(docs.select("doc_id", "text").join(sample_df, "doc_id")),
        shrinkage,
    )


def discriminant_from_moments(
    moments: np.ndarray, shrinkage: float
) -> QuadraticDiscriminant:
    """Build the model from each class's sum of outer products of (1, features)."""
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QuadraticDiscriminant(
            moments[:, 0, 1:], np.zeros_like(moments[:, 1:, 1:]), log_priors
        )

    def compute_scatter(sums: np.ndarray) -> np.ndarray:
        return sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / sums[0, 0]

    scatter_matrices = np.stack([compute_scatter(sums) for sums in moments])
    pooled_cov = scatter_matrices.sum(axis=0) / counts.sum()
    variances = np.maximum(
        np.diag(compute_scatter(moments.sum(axis=0))) / counts.sum(), _MIN_VARIANCE
    )
    blended_cov = (scatter_matrices + N_STATISTICS * pooled_cov) / (
        counts + N_STATISTICS
    )[:, None, None]
    cholesky_factors = np.linalg.cholesky(
        (1 - shrinkage) * blended_cov + shrinkage * np.diag(variances)
    )
    return QuadraticDiscriminant(
        means=moments[:, 0, 1:] / counts[:, None],
        inverse_factors=np.linalg.inv(cholesky_factors),
        log_weights=log_priors
        - np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(axis=1),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return true for the third of documents whose labels are held out for evaluation."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def drop_low_quality(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Keep the rows whose text the model predicts to be good, leaving all columns unchanged."""
    features_df = with_text_statistics(
        docs.select(F.struct("*").alias("document"), "text")
    )
    return (
        model.transform(features_df)
        .filter(F.col("predicted") == 1)
        .select("document.*")
    )


def document_quality(
    spark: SparkSession, data_dir: str, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Train on the labels that are not held out and score every document. Texts are read only once."""
    docs = repartition_small_scan(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
        "doc_id",
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", "quality"
    )
    held_out = is_held_out(F.col("doc_id"))

    ensure_checkpoint_dir(spark)
    features_df = with_text_statistics(docs).drop("text").checkpoint()
    model = fit_discriminant(
        features_df.join(labels.filter(~held_out), "doc_id"), shrinkage
    )
    return model.transform(features_df).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
