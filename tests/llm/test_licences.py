"""Test licence detection on held-out licence texts. All documents here are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm import licences
from tests.llm.conftest import generate_text, spark_hash
from tests.support import get_executed_plan, read_table_rows

HELD_OUT_LICENCE_TEXTS = {
    "Our little parser comes with an MIT licence, enjoy.": "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "You may use these icons according to CC BY-SA 3.0.": "CC-BY-SA",
    "Photos: CC BY-NC-SA 2.0.": "CC-BY-NC",
    "The data set is shared as CC BY 4.0.": "CC-BY",
    "The server falls under the GNU Affero General Public License v3.": "AGPL",
    "See the GNU Lesser General Public License for more details.": "LGPL",
    "You should have received a copy of the GNU General Public\nLicense along with this program.": "GPL",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    " the following conditions\n * are met:": "BSD",
    "© 2031 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "I have released into the public domain what follows.": "public-domain",
    "She renewed her fishing license on Monday.": "unknown",
    "Licensed under the Frobnicator Community License, Version 7.": "unknown",
    "Der Hund spielt mit dem Ball.": "unknown",
    "The Apache helicopter landed near MIT.": "unknown",
    "The museum is open to the general public.": "unknown",
}
SAMPLE_LICENCE_MARKERS = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "General Public License": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def classifier(spark, sample):
    return licences.train_classifier(spark.read.parquet(f"{sample}/documents.parquet"))


def test_classifies_held_out_licence_texts(spark, classifier):
    rows = [
        (i, f"{generate_text(i, 30)}\n\n{line}\n\n{generate_text(-i, 30)}")
        for i, line in enumerate(HELD_OUT_LICENCE_TEXTS)
    ]
    scanned = licences.scan_licences(
        spark.createDataFrame(rows, "doc_id bigint, text string"), classifier
    )
    assert {
        list(HELD_OUT_LICENCE_TEXTS)[row.doc_id]: row.licence
        for row in scanned.collect()
    } == HELD_OUT_LICENCE_TEXTS
    assert not any(
        operator in get_executed_plan(scanned)
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_dual_licences_short_tags_and_negations_with_null_ids(spark, classifier):
    expected = {
        "Released under the MIT License\nAll rights reserved": ["MIT", "proprietary"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
        "Take your pick of the MIT License and the GNU General Public License": [
            "GPL",
            "MIT",
        ],
        "Either the Mozilla Public License, the GNU GPL or the ISC License applies": [
            "GPL",
            "ISC",
            "MPL",
        ],
        "Only the GNU Lesser General Public License applies": ["LGPL"],
        "License: MIT": ["MIT"],
        "License: GPLv3": ["GPL"],
        "This file is NOT under the MIT License.": [],
        "It is no longer released under the Apache License 2.0 but under the BSD License.": [
            "BSD"
        ],
    }
    rows = [(None, "Filler.\n" * i + text) for i, text in enumerate(expected)]
    scanned = licences.scan_licences(
        spark.createDataFrame(rows, "doc_id bigint, text string"), classifier
    ).collect()
    actual = {
        list(expected)[row.findings[0].paragraph_no]: row.families
        for row in scanned
        if row.families
    }
    assert len(scanned) == len(expected) and actual == {
        text: families for text, families in expected.items() if families
    }


def test_probabilities_and_similarities_match_reference_scorer(spark, classifier):
    weights = dict(classifier.weights.collect())
    templates = defaultdict(list)
    for template in classifier.templates.collect():
        templates[template.family].append(set(template.features))
    family_counts = Counter(
        feature
        for feature_sets in templates.values()
        for feature in set.union(*feature_sets)
    )
    common_features = {
        feature
        for feature, n in family_counts.items()
        if n > len(classifier.classes) // 2
    }

    def compute_expected_findings(text: str) -> dict:
        words = re.findall("[a-z0-9]+", text.lower().replace("licence", "license"))
        features = {
            *map(spark_hash, words),
            *(spark_hash(*bigram) for bigram in pairwise(words)),
        } & weights.keys()
        remaining, findings = set(features), {}
        while remaining:
            odds = np.exp(
                np.sum([classifier.intercepts, *map(weights.get, remaining)], axis=0)
            )
            family = classifier.classes[odds.argmax()]
            if not (
                matched := remaining & set().union(*templates[family]) - common_features
            ):
                break
            similarity = max(
                len(features & feature_set) / len(feature_set)
                for feature_set in templates[family]
            )
            findings[family], remaining = (
                pytest.approx((odds.max() / odds.sum(), similarity)),
                remaining - matched,
            )
        return findings

    texts = [line.replace("\n", " ") for line in HELD_OUT_LICENCE_TEXTS]
    texts += [f"{first} {second}" for first, second in pairwise(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in licences.scan_licences(docs, classifier).collect():
        assert {
            f.family: (f.probability, f.similarity) for f in row.findings
        } == compute_expected_findings(texts[row.doc_id])


def test_detects_all_licences_in_unseen_documents_without_false_positives(
    spark, large_sample, classifier
):
    expected = {
        row["doc_id"]: sorted(
            family
            for marker, family in SAMPLE_LICENCE_MARKERS.items()
            if marker.lower() in row["text"].lower()
        )
        for row in read_table_rows(large_sample, "documents")
    }
    rows = licences.scan_licences(
        spark.read.parquet(f"{large_sample}/documents.parquet"), classifier
    ).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.families for row in rows} == expected
    )
    confidences = [
        finding.probability
        for row in rows
        for finding in row.findings
        if finding.confirmed
    ]
    assert sum(confidences) / len(confidences) > 0.85


def test_calibration_scales_down_overconfident_logits(spark):
    rows = (
        [([0.0, 4.0], 1)] * 8
        + [([0.0, 4.0], 0)]
        + [([4.0, 0.0], 0)] * 8
        + [([4.0, 0.0], 1)]
    )
    assert licences._calibrate(
        spark.createDataFrame(rows, "logits array<double>, label int"), 2
    ) == (0.5, 0.0)


def test_handles_edge_case_rows(spark, odd_documents, odd_rows, classifier):
    licensed_rows = [
        (
            100,
            generate_text(0, 50_000).replace("\n", " ")
            + " MIT License.\nAll rights reserved.",
            None,
            None,
            None,
        )
    ] * 2
    docs = odd_documents.union(
        spark.createDataFrame(licensed_rows, odd_documents.schema)
    )
    rows = licences.scan_licences(
        docs.withColumns({"family": F.lit(1), "words": F.lit(2)}), classifier
    ).collect()
    detected, duplicate = [
        row for row in rows if row.findings or row.families or row.licence != "unknown"
    ]
    assert len(rows) == len(odd_rows) + 2 and detected == duplicate
    assert [
        (finding.paragraph_no, finding.family) for finding in detected.findings
    ] == [(0, "MIT"), (1, "proprietary")]


def test_custom_templates_with_empty_corpus(spark, no_documents):
    custom_classifier = licences.train_classifier(
        no_documents, {"house": ["Internal circulation only, destroy after reading"]}
    )
    assert licences.scan_licences(no_documents, custom_classifier).collect() == []
    docs = spark.createDataFrame(
        [(1, "Internal circulation only; destroy after reading!")],
        "doc_id int, text string",
    )
    assert licences.scan_licences(docs, custom_classifier).first().licence == "house"
