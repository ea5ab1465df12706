"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR [OUT_DIR]

Each stage's output is written to Parquet and read back as the input of the next stage.
All stages except the last preserve the document columns.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sqltext import quoted
from riskloom.llm.frames import unique_column_name
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.packing import pack
from riskloom.llm.quality import apply_quality_rules
from riskloom.llm.queries import SEQUENCE_TOKENS, chunk_with_checksums, read_corpus
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.session import build_session
from riskloom.sources.folders import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and drop documents that are short, repetitive or lose too much text.

    Null and empty texts are dropped. Rows with a duplicate or null id are evaluated individually,
    and a null source is treated as a separate source.
    """
    return _apply_text_operator(
        docs, lambda df: apply_quality_rules(df, host="source").where("kept")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that already appear in an earlier document.

    No rows are dropped. Rows with a null text or id are unchanged, and rows that share an id are
    not deduplicated against each other.
    """
    return _apply_text_operator(
        docs, lambda df: drop_repeated_lines(df, min_length=10, min_documents=2)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Null and empty texts form one cluster, as do rows that share an id. Rows with a null id are
    always kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that already appear in an earlier document.

    No rows are dropped. Rows with a null text or id are unchanged, and rows that share an id are
    not deduplicated against each other.
    """
    return _apply_text_operator(
        docs, lambda df: remove_repeated_passages(df, min_words=13)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their token ids, into training sequences.

    Every row is packed regardless of its id. A null or empty text yields only the end token.
    """
    packed_df = pack(chunk_with_checksums(docs), SEQUENCE_TOKENS).pieces
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table of a data folder and return the packed chunks.

    Each stage's output is saved under the stage name in a new version of ``<out_dir>/corpus``.
    All stages process texts of any length without truncation and return an empty result for empty
    input. Extra columns, regardless of name, are passed through until the packing stage.
    """
    docs = read_corpus(spark, sf_dir)
    with (resolve_output_folder(spark, out_dir) / "corpus").new_version() as folder:
        for name, stage in STAGES:
            folder.write_table(name, stage(spark, docs, sf_dir))
            docs = folder.read_table(name)
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return its rows with the new ``text`` and the columns of ``docs``.

    Passthrough columns are saved in a struct so that operator outputs with the same name cannot
    overwrite them. ``n_chars`` is recomputed for rows whose text changed.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    backup_col = unique_column_name(docs, "aside")
    size_col = unique_column_name(docs, "size")
    transformed_df = operator(
        docs.withColumns(
            {
                backup_col: F.struct(*map(quoted, passthrough_cols)),
                size_col: F.octet_length("text"),
            }
        )
    )
    columns = {name: F.col(backup_col)[name] for name in passthrough_cols} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        new_n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        has_changed = F.octet_length("text") != F.col(size_col)
        columns["n_chars"] = F.when(has_changed, new_n_chars).otherwise(
            columns["n_chars"]
        )
    return transformed_df.select([columns[name].alias(name) for name in docs.columns])


if __name__ == "__main__":
    if len(sys.argv) not in (2, 3):
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
