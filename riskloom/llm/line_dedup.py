"""Removing lines that repeat across documents, with built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    TEXT_KEY,
    checkpoint_and_release_shuffle,
    text_key_columns,
    join_text_results,
    with_salt,
)
from riskloom.llm.text import digest, normalised_lines, null_to_empty, remove_lines


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` before and ``n_dropped``.

    Lines are compared without outer blanks and with A to Z in lower case. One that then has
    ``min_length`` code points and is found in ``min_documents`` documents stays only in the one
    with the smallest ``doc_id``, as often as it stands there.

    Every row is returned, even if no line is left. A null or empty text has one empty line and
    stays as it is, as does the text of a row without an id, whose lines are not counted. Rows with
    the same id count as one document and take nothing from each other. Texts of any length are
    read whole, other columns pass through, and no rows give no rows.
    """
    occurrences = with_salt(
        checkpoint_and_release_shuffle(_hash_long_lines(docs, min_length)), "doc_id"
    )
    per_salt = occurrences.groupBy("line", "salt").agg(
        F.count_distinct("doc_id").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
    )
    all_salts = Window.partitionBy("line")
    repeated = per_salt.withColumns(
        {
            "n_documents": F.sum("n_documents").over(all_salts),
            "first_doc_id": F.min("first_doc_id").over(all_salts),
        }
    ).where(F.col("n_documents") >= min_documents)
    dropped = (
        occurrences.join(repeated, ["line", "salt"])
        .where("doc_id > first_doc_id")
        .groupBy(*TEXT_KEY)
        .agg(F.collect_set("line_no").alias("line_numbers"))
    )
    n_lines = F.regexp_count(null_to_empty("text"), F.lit("\n")) + 1
    return join_text_results(docs, dropped, _dedup_result_columns, measures=n_lines)


def _hash_long_lines(docs: DataFrame, min_length: int) -> DataFrame:
    identified = docs.where(F.col("doc_id").isNotNull()).select(
        *text_key_columns(), "text"
    )
    numbered = identified.select(
        *TEXT_KEY, F.posexplode(normalised_lines("text")).alias("line_no", "line")
    )
    return numbered.where(F.length("line") >= min_length).withColumn(
        "line", digest("line")
    )


def _dedup_result_columns(dropped: Column, n_lines: Column) -> dict[str, Column]:
    return {
        "text": remove_lines("text", dropped["line_numbers"]),
        "n_lines": n_lines.cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped["line_numbers"]), F.lit(0)).cast(
            "bigint"
        ),
    }
