"""Audit reports that run the corpus operators over the full tables in a data directory.

Each report has one row per document, page, vector or chunk. Texts and token ids are summarised as
counts and digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import round_trip_documents
from riskloom.llm.embedding_dedup import cluster_embeddings
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.packing import tokenize_and_chunk, pack
from riskloom.llm.quality import METRIC_COLUMNS, apply_quality_rules
from riskloom.llm.simhash import cluster_by_simhash
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.text import null_to_empty, words
from riskloom.llm.token_store import read_token_store, write_token_store
from riskloom.llm.tokenizing import resolve_tokenizer_path
from riskloom.llm.warc import read_records, write_archive
from riskloom.sources.folders import resolve_output_folder
from riskloom.sources.tables import get_table_path

# Tokenizer files and their end-of-document token ids.
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0

SEQUENCE_TOKENS = 2048


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and report record metadata read back through the index."""
    with (resolve_output_folder(spark, out_dir) / "archive").new_version() as archive:
        index = write_archive(read_corpus(spark, data_dir, "pages"), archive.path)
    return read_records(index, archive.path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines and a digest of the rest."""
    deduped = drop_repeated_lines(
        read_corpus(spark, data_dir), min_length=10, min_documents=2
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, read it back and report each document's offset and checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    with (resolve_output_folder(spark, out_dir) / "tokens").new_version() as store:
        write_token_store(
            read_corpus(spark, data_dir), store.path, tokenizer_path, WORD_END_ID
        )
    stored = read_token_store(spark, store.path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in duplicate passages and a digest of the rest."""
    deduped = remove_repeated_passages(read_corpus(spark, data_dir), min_words=13)
    remaining_words = deduped.select(
        "doc_id", "n_removed", words("text").alias("words")
    )
    return remaining_words.select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(F.concat_ws(" ", "words")).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate count, its cluster and whether it is kept."""
    return cluster_embeddings(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return round_trip_documents(read_corpus(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("text").alias("decoded_sha256"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's checksum and position in the packed training sequences."""
    chunks = chunk_with_checksums(read_corpus(spark, data_dir), tokenizer_dir)
    return pack(chunks.drop("ids"), SEQUENCE_TOKENS).pieces


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document mentions, whether verbatim or reworded."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.concat_ws(",", "base_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and flags, using ``source`` as the host."""
    results = apply_quality_rules(read_corpus(spark, data_dir), host="source")
    return results.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_boilerplate_words"
    )


def chunk_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with byte-level BPE, split into chunks that fit a sequence and add ``ids_crc32``."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_path, BYTE_END_ID, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _sha256(text: Column | str) -> Column:
    return F.sha2(null_to_empty(text), 256)
