"""Test the corpus reports and pipeline on sample data against SQL and brute-force references."""

import re
import zlib
from collections import Counter
from functools import partial
from hashlib import sha256
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import queries, queries_sql
from riskloom.llm.tokenizing import resolve_tokenizer_path
from riskloom.sources.folders import Folder
from tests.comparing import assert_tables_equal, physical_plan, run_concurrently
from tests.llm import brute, corpora

REPORTS = (
    "simhash_near_dedup",
    "warc_round_trip",
    "line_dedup",
    "token_store_round_trip",
    "substring_dedup",
    "embedding_near_dedup",
    "bpe_round_trip",
    "best_fit_packing",
    "license_scan",
    "quality_rules",
)


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(tuple(row.values()) for row in table.to_pylist())


@pytest.fixture(scope="module")
def report(spark, small_book):
    def run_report(name: str) -> pa.Table:
        return getattr(queries, name)(spark, small_book).toArrow()

    futures = run_concurrently({name: partial(run_report, name) for name in REPORTS})
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def rows(small_book) -> list[tuple]:
    columns = ["doc_id", "text", "source"]
    return to_sorted_tuples(
        pq.read_table(f"{small_book}/documents.parquet", columns=columns)
    )


@pytest.mark.parametrize("name", ["warc_round_trip", "line_dedup", "substring_dedup"])
def test_report_matches_reference_sql(report, small_book, name):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.from_arrow(pq.read_table(f"{small_book}/{table}.parquet")).create(
                table
            )
        assert_tables_equal(
            report(name), pa.table(conn.sql(getattr(queries_sql, name.upper())))
        )


def test_fingerprints_are_formatted_as_16_hex_digits(report, rows):
    expected = [
        (doc_id, f"{simhash:016x}", cluster_id)
        for doc_id, simhash, cluster_id in brute.simhash_groups(rows)
    ]
    assert to_sorted_tuples(report("simhash_near_dedup")) == expected


def test_token_report_digests_match_tokenizers_library(report, rows):
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    encoded = {doc_id: brute.encode_text(path, text) for doc_id, text, _ in rows}
    offsets = accumulate((len(ids) + 1 for ids in encoded.values()), initial=0)
    assert to_sorted_tuples(report("token_store_round_trip")) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(brute.pack_token_ids([*ids, 2])))
        for (doc_id, ids), offset in zip(encoded.items(), offsets)
    ]

    def compute_digests(ids: list[int]) -> list[str]:
        texts = " ".join(map(str, ids)), brute.tokenizer(path).decode(ids, False)
        return [sha256(text.encode()).hexdigest() for text in texts]

    expected = [
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded.items()
    ]
    assert to_sorted_tuples(report("bpe_round_trip")) == expected


def test_packing_preserves_all_tokens_with_high_utilization(report, rows):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    chunks = to_sorted_tuples(report("best_fit_packing"))
    ids = {doc_id: [*brute.encode_text(path, text), 0] for doc_id, text, _ in rows}
    for doc_id, _, start, length, checksum, *_ in chunks:
        assert checksum == zlib.crc32(
            brute.pack_token_ids(ids[doc_id][start : start + length])
        )
    n_tokens = sum(map(len, ids.values()))
    assert sum(chunk[3] for chunk in chunks) == n_tokens
    assert len({chunk[5] for chunk in chunks}) < 1.02 * n_tokens / 2048


def test_all_near_duplicate_vectors_are_found(report, small_book):
    vectors = pq.read_table(
        f"{small_book}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    assert to_sorted_tuples(
        report("embedding_near_dedup")
    ) == brute.cluster_by_embedding(to_sorted_tuples(vectors))


def test_quality_results_match_brute_force(report, rows):
    expected = [
        (doc_id, *metrics)
        for doc_id, _, *metrics in brute.compute_quality_metrics(rows)
    ]
    assert [row[:8] for row in to_sorted_tuples(report("quality_rules"))] == expected


def test_license_phrases_match_brute_force_and_templates_add_labels(report, rows):
    phrases = {
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
        "mit": "under the mit license",
    }
    for (doc_id, text, _), actual in zip(
        rows, to_sorted_tuples(report("license_scan")), strict=True
    ):
        words = re.findall("[a-z0-9\x80-\U0010ffff]+", brute.lower(text))
        matches = {
            pos: label
            for label, phrase in phrases.items()
            for pos, window in enumerate(
                brute.sliding_windows(words, len(phrase.split()))
            )
            if " ".join(window) == phrase
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        labels = sorted(set(matches.values()))
        assert actual[:6] == (
            doc_id,
            len(words),
            len(matches),
            *match_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(actual[6].split(","))
        assert ("gpl-3" in actual[6]) == ("General Public License, version 3" in text)


@pytest.mark.parametrize("name", ["line_dedup", "license_scan", "quality_rules"])
def test_native_report_plans_have_no_python_operators(
    spark, small_book, monkeypatch, name
):
    # Disable checkpointing so that a single physical plan covers every step.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    plan = physical_plan(getattr(queries, name)(spark, small_book))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|SinglePartition|NestedLoop", plan
    )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, awkward_documents, tmp_path
):
    extra_columns = {
        "n_chars": F.length("text"),
        "kept": F.lit("own"),
        "n_removed": F.lit("own"),
    }
    input_df = awkward_documents.withColumns(extra_columns)
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).collect()
    output_dir = (Folder(spark, tmp_path) / "corpus").current_version()
    stage_dfs = [output_dir.read_table(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    for df in stage_dfs:
        assert df.dtypes == input_df.dtypes
        extra_values = corpora.collect_multiset(
            df, "kept", "n_removed", F.expr("n_chars <=> length(text)")
        )
        assert set(extra_values) == {("own", "own", True)}

    filtered, line_deduped, simhash_deduped, substring_deduped = (
        list(corpora.collect_multiset(df, "doc_id", "text").elements())
        for df in stage_dfs
    )
    quality_results = brute.compute_quality_metrics(corpora.awkward())
    assert Counter(filtered) == Counter(row[:2] for row in quality_results if row[-1])
    assert Counter(line_deduped) == Counter(
        row[:2] for row in brute.line_dedup(filtered)
    )
    cluster_ids = {cluster_id for *_, cluster_id in brute.simhash_groups(line_deduped)}
    assert Counter(doc_id for doc_id, _ in simhash_deduped) == Counter(cluster_ids)
    assert Counter(
        (key, " ".join(brute.words(text))) for key, text in substring_deduped
    ) == Counter(row[:2] for row in brute.substring_dedup(simhash_deduped))
    assert (
        len(
            {
                frozenset(rows)
                for rows in (filtered, line_deduped, simhash_deduped, substring_deduped)
            }
        )
        == 4
    )
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    for doc_id, text in substring_deduped:
        doc_chunks = sorted(
            (row.piece, row.ids) for row in chunks if row.doc_id == doc_id
        )
        assert b"".join(ids for _, ids in doc_chunks) == brute.pack_token_ids(
            [*brute.encode_text(path, text), 0]
        )


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        ([], [0, 0, 0, 0, 0]),
        ([(None, None, None), (1, "", None), (1, "", None)], [0, 3, 2, 3, 3]),
    ],
    ids=["no rows", "nulls and repeats"],
)
def test_every_stage_handles_empty_and_null_input(spark, documents, rows, sizes):
    def count_output_rows(stage) -> int:
        return len(
            stage(
                spark, corpora.with_conflicting_columns(documents(rows)), ""
            ).collect()
        )

    tasks = {
        name: partial(count_output_rows, stage)
        for name, stage in corpus_pipeline.STAGES
    }
    assert [future.result() for future in run_concurrently(tasks).values()] == sizes
