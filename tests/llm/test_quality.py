"""Test per-document and cross-document quality rules."""

from collections import Counter

from pyspark.sql import functions as F

from riskloom.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.llm import brute, corpora
from tests.llm.corpora import generate_text


def test_edge_case_documents_match_brute_force(awkward_documents):
    result_df = apply_quality_rules(
        awkward_documents.withColumn("kept", F.lit("replaced"))
    )
    actual = corpora.collect_multiset(
        result_df, "doc_id", "text", *METRIC_COLUMNS, "base_failed", "kept"
    )
    assert actual == Counter(brute.compute_quality_metrics(corpora.awkward()))
    assert set(corpora.collect_multiset(result_df, "host", "found")) == {
        ("host", "found")
    }


def test_metrics_for_repetitive_texts_match_brute_force(documents):
    texts = [
        generate_text(seed, 5 * seed, vocabulary=2 + seed % 2) for seed in range(60)
    ]
    texts += ["a " * 300_000, "x <b> & $5\n \n \nx <b> & $5\nx <b> & $5 \n#*%|"]
    df = documents([(n, text, "s") for n, text in enumerate(texts)])
    metrics = df.select("doc_id", compute_text_metrics(F.col("text"))).collect()
    assert [tuple(row[1]) for row in sorted(metrics)] == list(
        map(brute.text_measures, texts)
    )


def test_values_at_threshold_pass(documents):
    repeated_text = f"{generate_text(1, 9)} and {generate_text(1, 9)}"
    texts = [
        generate_text(2, 19),
        generate_text(3, 20),
        f"{repeated_text} {generate_text(4, 40)}",
        f"{repeated_text} {generate_text(5, 41)}",
    ]
    result_df = apply_quality_rules(
        documents([(n, text, "s") for n, text in enumerate(texts)])
    )
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        False,
        True,
        False,
        True,
    ]


def test_boilerplate_is_counted_per_host_and_must_exceed_both_thresholds(documents):
    menu = generate_text(0, 30)
    hosts = {"often": (6, 6), "few": (5, 5), "diluted": (6, 12)}
    rows = [
        (
            host_no * 100 + n,
            f"{menu * (n < n_with_menu)}\n{generate_text(1 + n, 28 + n)}",
            f"http://{host}/{n}",
        )
        for host_no, (host, (n_with_menu, n_documents)) in enumerate(hosts.items())
        for n in range(n_documents)
    ]
    host = F.parse_url("source", F.lit("HOST"))
    results = apply_quality_rules(
        documents(rows), host, QualityRules(max_line_percent=50)
    ).collect()
    assert {row.doc_id for row in results if row.n_boilerplate_words == 30} == set(
        range(6)
    )
    assert {row.doc_id for row in results if row.depleted} == {0, 1}
    assert {row.doc_id for row in results if not row.kept} == {0, 1}


def test_empty_input_returns_no_rows(documents):
    assert apply_quality_rules(documents([])).count() == 0
