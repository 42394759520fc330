"""Detect licence statements in documents with a trained paragraph classifier.

A multinomial logistic regression on binary unigram and bigram features distinguishes licence families from each other
and from the 'unknown' class, which covers ordinary text and unrecognised licences. It is trained on augmented templates
and a bounded sample of the corpus. The softmax temperature and the 'unknown' bias are calibrated on a validation set.
A paragraph may match several families. A prediction is confirmed when the paragraph contains most of the n-grams in
one of that family's templates.

The implementation uses only built-in DataFrame functions and Spark ML. The scan joins each paragraph's n-grams against
a broadcast vocabulary, whose size is bounded by the templates, so only matching n-grams are shuffled.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.llm.licence_templates import NOTICE_PREFIXES, HARD_NEGATIVES, TEMPLATES
from fitloom.operators.skew import repartition_small_scan
from fitloom.storage import ensure_checkpoint_dir

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 2000
MIN_SIMILARITY = 0.8
MAX_TEMPLATE_CHARS = 1 << 20
_N_AUGMENTATIONS = 32
_WORD_DROPOUT_PERCENT = 8
_REGULARISATION = 1e-4
# Split on blank lines and line breaks. A single break after a letter, digit or comma is treated as a line wrap.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<![\p{L}\p{N},]\r?\n))"
# Matches a negated licence clause, up to the next punctuation mark, "but" or end of line.
_NEGATION_PATTERN = r"(?i)n(?:ot|ever|o longer) (?:\w+ed |available )?(?:under|covered by) .{0,200}?(?:[.,;](?!\d)| but |\n|$)"
# Texts are keyed by two 64-bit hashes because document IDs may be null or duplicated.
_TEXT_KEYS = ["text_hash", "second_hash"]
_PARAGRAPH_KEYS = [*_TEXT_KEYS, "paragraph_no"]


@dataclass(frozen=True)
class LicenceClassifier:
    """A trained licence classifier.

    Attributes:
        classes: Class names, with 'unknown' first.
        intercepts: Calibrated intercept for each class.
        weights: One row per ``feature``, with its weight for each class.
        templates: One row per template, with columns ``family``, ``template`` and ``features``.
    """

    classes: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame


def _with_text_hashes(docs: DataFrame) -> DataFrame:
    hashes = {name: F.xxhash64(F.lit(name), "text") for name in _TEXT_KEYS}
    return docs.select("doc_id", "text").withColumns(hashes)


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    """Split each text into paragraphs and remove negated licence clauses."""
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph_no", "text"
    )
    return (
        _with_text_hashes(docs)
        .select(*_TEXT_KEYS, paragraphs)
        .withColumn("text", F.regexp_replace("text", _NEGATION_PATTERN, " "))
    )


def _extract_ngrams(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``text`` into unigrams (``word``) and bigrams (``word``, ``next``), each hashed into ``feature``."""
    words = F.split(
        F.replace(F.lower("text"), F.lit("licence"), F.lit("license")),
        r"[^a-z0-9\p{L}]+",
    )
    next_words = F.slice("words", 2, F.array_size("words"))
    return (
        texts.select(*keys, words.alias("words"))
        .select(
            *keys,
            F.inline(
                F.arrays_zip(
                    F.col("words").alias("word"), next_words.alias("following")
                )
            ),
        )
        .select(
            *keys, "word", "following", F.explode(F.lit([False, True])).alias("is_pair")
        )
        .select(
            *keys, "word", F.when(F.col("is_pair"), F.col("following")).alias("next")
        )
        .withColumn("feature", F.xxhash64("word", "next"))
    )


def _extract_features(
    texts: DataFrame, keys: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Collect each text's distinct in-vocabulary n-grams into ``features``, dropping texts that have none."""
    matched_ngrams = _extract_ngrams(texts, keys).join(
        F.broadcast(vocabulary.select("feature")), "feature", "left_semi"
    )
    return matched_ngrams.groupBy(*keys).agg(F.collect_set("feature").alias("features"))


def _with_logits(
    feature_sets: DataFrame, weights: DataFrame, intercepts: Sequence[float]
) -> DataFrame:
    """Add a ``logits`` column with the linear score for each class."""
    keys = [name for name in feature_sets.columns if name != "features"]
    logits = [
        F.sum(F.col("weights")[label]) + intercept
        for label, intercept in enumerate(intercepts)
    ]
    return (
        feature_sets.select(*keys, F.explode("features").alias("feature"))
        .join(F.broadcast(weights), "feature")
        .groupBy(*keys)
        .agg(
            F.collect_list("feature").alias("features"),
            F.array(*logits).alias("logits"),
        )
    )


def _log_softmax(logits: Sequence[Column], target_logit: Column) -> Column:
    """Return the log-softmax of ``target_logit`` over ``logits``."""
    return -F.log(sum(F.exp(logit - target_logit) for logit in logits))


def _sample_background(
    docs: DataFrame, templates: DataFrame, vocabulary: DataFrame, n_paragraphs: int
) -> DataFrame:
    """Return features for up to ``n_paragraphs`` sampled corpus paragraphs, excluding those similar to a template."""
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(docs.count(), 1)))
    sample = _split_paragraphs(docs.filter(hash_bucket < n_paragraphs // 2)).withColumn(
        "example", F.xxhash64(*_PARAGRAPH_KEYS)
    )
    sample = _extract_features(
        sample.orderBy("example").limit(n_paragraphs), ["example"], vocabulary
    ).checkpoint()
    template_features = templates.select(
        "template", F.array_size("features").alias("size"), F.explode("features")
    )
    template_matches = (
        sample.select("example", F.explode("features"))
        .join(F.broadcast(template_features), "col")
        .groupBy("example", "template", "size")
        .count()
        .filter(F.col("count") > F.col("size") / 2)
    )
    return sample.join(F.broadcast(template_matches), "example", "left_anti")


def _calibrate(validation_df: DataFrame, n_classes: int) -> tuple[float, float]:
    """Grid-search for the logit scale and 'unknown' class bias that maximise the validation log-likelihood."""
    scale = F.col("factor")
    unknown_bias = F.col("shift")
    logits = F.col("logits")
    calibrated_logits = [
        logits[0] * scale + unknown_bias,
        *(logits[label] * scale for label in range(1, n_classes)),
    ]
    label_logit = F.get(logits, "label") * scale + F.when(
        F.col("label") == 0, unknown_bias
    ).otherwise(0.0)
    best_params = (
        validation_df.withColumn(
            "factor", F.explode(F.lit([2 ** (step / 4) for step in range(-6, 7)]))
        )
        .withColumn("shift", F.explode(F.lit([step / 2 for step in range(-6, 7)])))
        .groupBy(scale, unknown_bias)
        .agg(
            F.round(F.avg(_log_softmax(calibrated_logits, label_logit)), 9).alias(
                "likelihood"
            )
        )
        .orderBy(F.desc("likelihood"), scale, unknown_bias)
        .first()
    )
    return best_params.factor, best_params.shift


def train_classifier(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> LicenceClassifier:
    """Train a classifier on each family's templates and up to ``background_paragraphs`` paragraphs from ``docs``.

    Features are the n-grams of the templates and hard negatives, excluding those made up entirely of stop words. Each
    of these texts is augmented with notice prefixes and word dropout. A quarter of all examples are held out for
    calibration. ``docs`` may be empty.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *templates]
    records = [
        {"label": classes.index(family), "text": text}
        for family in templates
        for text in templates[family]
    ]
    if (
        not records
        or sum(len(record["text"]) for record in records) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"there must be templates, of at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    records += [{"label": 0, "text": text} for text in HARD_NEGATIVES]
    one_row = spark.range(1, numPartitions=1)
    templates_df = one_row.select(
        F.inline(
            F.from_json(
                F.lit(json.dumps(records)), "array<struct<label:int,text:string>>"
            )
        )
    )
    templates_df = templates_df.withColumn("template", F.col("text"))

    ensure_checkpoint_dir(spark)
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    word = F.col("word")
    next_word = F.col("next")
    template_features = (
        _extract_ngrams(templates_df, ["label", "template"])
        .filter(
            (~word.isin(stop_words) | ~next_word.isin(stop_words))
            & (word != "")
            & ~next_word.eqNullSafe("")
        )
        .groupBy("label", "template")
        .agg(F.collect_set("feature").alias("features"))
        .checkpoint()
    )
    family = F.get(F.lit(classes), "label").alias("family")
    licence_templates = template_features.filter(F.col("label") > 0).select(
        family, "template", "features"
    )
    features = sorted(
        {feature for row in template_features.collect() for feature in row.features}
    )
    vocabulary = template_features.select(F.explode("features").alias("feature"))

    example_id = F.col("example")
    variant = F.col("variant")
    retained_words = F.filter(
        F.split("text", " "),
        lambda _, index: F.pmod(F.xxhash64(example_id, index), F.lit(100))
        >= _WORD_DROPOUT_PERCENT,
    )
    augmented_df = (
        templates_df.withColumn(
            "variant", F.explode(F.sequence(F.lit(0), F.lit(_N_AUGMENTATIONS - 1)))
        )
        .withColumn("example", F.xxhash64("text", variant))
        .withColumn(
            "text",
            F.concat_ws(
                " ",
                F.get(F.lit(list(NOTICE_PREFIXES)), variant % len(NOTICE_PREFIXES)),
                retained_words,
            ),
        )
    )
    background_df = _sample_background(
        docs, licence_templates, vocabulary, background_paragraphs
    ).withColumn("label", F.lit(0))
    examples = _extract_features(
        augmented_df, ["example", "label"], vocabulary
    ).unionByName(background_df)
    # The dataset is small by construction. A single sorted partition makes training fast and deterministic.
    examples = examples.coalesce(1).sortWithinPartitions("example").checkpoint()
    is_validation = F.pmod(example_id, F.lit(4)) == 0

    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, features)), "terms", "presence", binary=True
    )
    train_df = examples.filter(~is_validation).withColumn(
        "terms", F.col("features").cast("array<string>")
    )
    model = LogisticRegression(
        featuresCol="presence",
        family="multinomial",
        regParam=_REGULARISATION,
        standardization=False,
        maxIter=40,
    ).fit(vectorizer.transform(train_df))
    weight_records = [
        {"feature": f, "weights": w}
        for f, w in zip(features, model.coefficientMatrix.toArray().T.tolist())
    ]
    weights = F.from_json(
        F.lit(json.dumps(weight_records)),
        "array<struct<feature:bigint,weights:array<double>>>",
    )
    weights, intercepts = (
        one_row.select(F.inline(weights)).checkpoint(),
        model.interceptVector.toArray().tolist(),
    )

    scale, unknown_bias = _calibrate(
        _with_logits(examples.filter(is_validation), weights, intercepts), len(classes)
    )
    intercepts = [
        intercepts[0] * scale + unknown_bias,
        *(intercept * scale for intercept in intercepts[1:]),
    ]
    weights = weights.withColumn(
        "weights", F.transform("weights", lambda weight: weight * scale)
    )
    return LicenceClassifier(classes, intercepts, weights, licence_templates)


def _predict_families(
    feature_sets: DataFrame, classifier: LicenceClassifier
) -> DataFrame:
    """Return one row per paragraph and predicted ``family``, with its ``probability`` and all the paragraph's ``features``.

    Each iteration records the most probable family, removes that family's template n-grams and reclassifies the rest,
    until 'unknown' is predicted. A dual licence therefore yields both families, while a name that contains another,
    such as the Lesser General Public License, yields only its own. N-grams shared by most families are never removed.
    """
    classes = classifier.classes
    logits = F.col("logits")
    log_probability = _log_softmax(
        [logits[label] for label in range(len(classes))], F.col("top")
    )
    family_features = (
        classifier.templates.select("family", F.explode("features").alias("feature"))
        .distinct()
        .withColumn("n_families", F.count("*").over(Window.partitionBy("feature")))
        .filter(F.col("n_families") <= len(classes) // 2)
        .groupBy("family")
        .agg(F.collect_list("feature").alias("explained"))
        .checkpoint()
    )
    pending_paragraphs = feature_sets.withColumn("all_features", F.col("features"))
    prediction_dfs = []
    for _ in classes:
        top_predictions = (
            _with_logits(pending_paragraphs, classifier.weights, classifier.intercepts)
            .withColumn("top", F.array_max(logits))
            .withColumn(
                "family",
                F.element_at(
                    F.lit(classes), F.array_position(logits, F.col("top")).cast("int")
                ),
            )
            .join(F.broadcast(family_features), "family")
            .filter(F.arrays_overlap("features", "explained"))
            .withColumn("features", F.array_except("features", "explained"))
            .select(
                *pending_paragraphs.columns,
                "family",
                F.round(F.exp(log_probability), 9).alias("probability"),
            )
            .checkpoint()
        )
        prediction_dfs.append(
            top_predictions.select(
                *_PARAGRAPH_KEYS,
                "family",
                "probability",
                F.col("all_features").alias("features"),
            )
        )
        pending_paragraphs = top_predictions.filter(
            F.array_size("features") > 0
        ).select(*pending_paragraphs.columns)
        if pending_paragraphs.isEmpty():
            break
    return reduce(lambda acc, df: acc.union(df), prediction_dfs)


def scan_licences(
    docs: DataFrame,
    classifier: LicenceClassifier,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Classify every paragraph of ``text``, without truncation, and return one result per input row.

    The output contains ``doc_id`` and:

    - ``licence``: the most probable confirmed family (the earliest in the text on a tie), or 'unknown'.
    - ``families``: all confirmed families.
    - ``findings``: the families predicted for each paragraph (indexed from 0), each with its probability, its
      similarity (the fraction of the closest template's n-grams found in the paragraph) and whether it is confirmed,
      which requires at least ``min_similarity``.

    Negated clauses such as "not licensed under ..." are ignored. Null and empty texts have no findings. Rows with a
    duplicate or null ID are each classified by their own text. Other input columns are ignored.
    """
    predictions = _predict_families(
        _extract_features(_split_paragraphs(docs), _PARAGRAPH_KEYS, classifier.weights),
        classifier,
    )
    templates = classifier.templates.withColumnRenamed("features", "expected")
    similarity = F.array_size(F.array_intersect("features", "expected")) / F.array_size(
        "expected"
    )
    match = F.struct(
        similarity.alias("similarity"),
        F.array_size("expected").alias("size"),
        "template",
    )
    is_confirmed = (F.col("match.similarity") >= min_similarity).alias("confirmed")
    finding = F.struct(
        "paragraph_no",
        "family",
        "probability",
        "match.template",
        "match.similarity",
        is_confirmed,
    )
    findings = (
        predictions.join(F.broadcast(templates), "family")
        .groupBy(*_PARAGRAPH_KEYS, "family", "probability")
        .agg(F.max(match).alias("match"))
        .select(*_TEXT_KEYS, finding.alias("finding"))
    )

    confirmed_family = F.when(F.col("finding.confirmed"), F.col("finding.family"))
    rank_key = F.when(
        confirmed_family.isNotNull(),
        F.struct(
            "finding.probability", -F.col("finding.paragraph_no"), confirmed_family
        ),
    )
    reports = findings.groupBy(*_TEXT_KEYS).agg(
        F.max_by(confirmed_family, rank_key).alias("licence"),
        F.sort_array(F.collect_set(confirmed_family)).alias("families"),
        F.sort_array(F.collect_list("finding")).alias("findings"),
    )
    # Repartition so that AQE can split the skewed join when a text has many duplicates.
    joined_df = _with_text_hashes(docs).join(
        reports.repartition(F.xxhash64(*_TEXT_KEYS)), _TEXT_KEYS, "left"
    )
    array_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("families", "findings")
    ]
    return joined_df.select(
        "doc_id", F.coalesce("licence", F.lit(UNKNOWN)).alias("licence"), *array_columns
    )


def document_licences(
    spark: SparkSession,
    data_dir: str,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> DataFrame:
    """Train the paragraph classifier and return the confirmed licence families for each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    classifier = train_classifier(docs, background_paragraphs=background_paragraphs)
    return scan_licences(repartition_small_scan(docs, "doc_id"), classifier)
