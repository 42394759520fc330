"""Convert raw documents to token ids: quality filtering, near-deduplication, source mixing and tokenization.

Each stage reads the previous stage's output and writes Parquet to shared storage, so losing an executor requires
recomputing at most the current stage. Every stage except the last preserves the document schema.
"""

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm import mixing, pieces, quality, simhash
from fitloom.storage import ensure_checkpoint_dir, next_version_path


def _get_model_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {pieces.MODEL_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the stored documents, excluding the holdout set, and drop the rows it rejects.

    Training uses at most ``quality.MAX_EXAMPLES`` labels. Each row is scored on its full text only, regardless of its
    id and other columns. Null text is treated as empty.
    """
    stored_docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    train_labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        ~quality.is_held_out(F.col("doc_id"))
    )
    return quality.drop_low_quality(
        docs, quality.fit_on_labelled_texts(stored_docs, train_labels)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the one with the smallest id in each near-duplicate cluster.

    Exactly one row per cluster is kept, even with duplicate or null rows or ids. Texts with no words form one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count.

    A null source is treated as its own source, null text counts as zero words, and empty input gives empty output.
    """
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, using the model in TOKENIZER_DIR. All rows and other columns are kept."""
    return pieces.encode(docs, _get_model_path()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the last stage."""
    # Fail fast if the tokenizer is not configured, before running the earlier stages.
    _get_model_path()
    run_dir = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    )
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
