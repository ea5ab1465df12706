"""Test license scanning against a brute-force comparison of every block with every template."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskloom.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm import corpora

RESULT_COLUMNS = (
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
)

# These notices are synthetic test data.
CASES = {
    "Released under the MIT-License; CC BY-NC too.": (
        9,
        2,
        1,
        5,
        ["cc-by-nc", "mit"],
        ["cc-by-nc", "mit"],
        1.0,
    ),
    "under the. mit_license\nunder the mit license": (
        8,
        2,
        0,
        4,
        ["mit"],
        ["mit"],
        1.0,
    ),
    "Use version 3 of the GNU General\nPublic License.": (
        9,
        0,
        None,
        None,
        [],
        ["gpl-3"],
        1.0,
    ),
    "Version 2 of the Apache License. All rights reserved.": (
        9,
        0,
        None,
        None,
        [],
        ["all-rights-reserved", "apache-2"],
        1.0,
    ),
    "This is free, unencumbered software released into the public domain.": (
        10,
        0,
        None,
        None,
        [],
        ["unlicense"],
        10 / 11,
    ),
    "Under the MIT licenseé, Apache License version 20": (
        8,
        0,
        None,
        None,
        [],
        ["mit"],
        1.0,
    ),
    "All rights. Reserved seats. cc by": (6, 0, None, None, [], [], 0.0),
    "": (0, 0, None, None, [], [], 0.0),
    None: (0, 0, None, None, [], [], 0.0),
}


@pytest.mark.parametrize("doc_id", [7, None])
def test_detects_notices_per_row_with_duplicate_or_null_ids(documents, doc_id):
    df = documents([(doc_id, text, None) for text in CASES] * 2)
    results = scan_licenses(corpora.with_conflicting_columns(df)).collect()
    assert len(results) == 2 * len(CASES)
    for row in results:
        assert tuple(row[name] for name in RESULT_COLUMNS) == CASES[row.text]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_keep_all_matching_blocks(documents, threshold):
    rng = random.Random(5)

    def generate_sentence(max_words: int) -> str:
        word_ids = rng.choices(
            range(25), [1 / (1 + n) for n in range(25)], k=rng.randint(1, max_words)
        )
        return " ".join(f"t{n}" for n in word_ids)

    templates = [(f"label{n}", generate_sentence(16)) for n in range(15)]
    rows = [
        (n, ". ".join(generate_sentence(30) for _ in range(5)), "s") for n in range(80)
    ]
    expected = Counter(
        (doc_id, block_no, template_no, len(overlap) / len(tokens))
        for doc_id, text, _ in rows
        for block_no, block in enumerate(re.split(r"\. ", text))
        for template_no, tokens in enumerate(
            set(template.split()) for _, template in templates
        )
        if len(overlap := tokens & set(block.split()))
        >= Fraction(str(threshold)) * len(tokens)
    )
    matches_df = find_matching_blocks(documents(rows), templates, threshold)
    assert (
        corpora.collect_multiset(
            matches_df, "doc_id", "block_no", "template_no", "containment"
        )
        == expected
    )
    assert 0 < len(expected) < 80 * 5 * 15


def test_detects_notice_at_end_of_long_text(documents):
    text = f"{corpora.generate_text(1, 500_000)} under the MIT license"
    result = scan_licenses(documents([(1, text, "s")])).first()
    assert (result.first_word, result.labels) == (500_000, ["mit"])


def test_find_matching_blocks_reads_each_text_once(spark, documents):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(text):
        read_count.add(1)
        return text

    df = documents([(n, text, "s") for n, text in enumerate(CASES)])
    instrumented_df = df.withColumn(
        "text", F.udf(count_read).asNondeterministic()("text")
    )
    assert find_matching_blocks(instrumented_df).collect()
    assert read_count.value == len(CASES)


@pytest.mark.parametrize(
    ("wording", "same", "other"),
    [
        ("kit licence", "É KIT Licence", "\N{KELVIN SIGN}it licence"),
        ("kit licence", "KIT_LICENCE", "KİT LİCENCE"),
        ("École libre", "ÉCOLE LIBRE", "école libre"),
    ],
)
def test_matching_is_case_insensitive_for_ascii_only(documents, wording, same, other):
    # These notices are synthetic test data.
    df = documents([(1, same, "s"), (2, other, "s")])
    notices = [("own", wording)]
    for phrases, templates in ((notices, []), ([], notices)):
        labels_df = scan_licenses(df, phrases, templates).select("doc_id", "labels")
        assert dict(labels_df.collect()) == {1: ["own"], 2: []}


def test_empty_input_returns_no_rows(documents):
    assert scan_licenses(documents([])).count() == 0
