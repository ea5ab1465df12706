"""Quality rules for documents, with built-in functions only.

Two rules look at a text alone: it must have enough words and must not repeat itself. The third
looks across documents. Lines that a host puts on many of its pages, such as menus and footers, are
removed, and a document with too little left is rejected.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    TEXT_KEY,
    checkpoint_and_release_shuffle,
    text_key_columns,
    join_text_results,
    with_salt,
)
from riskloom.llm.text import (
    WORD_PATTERN,
    digest,
    let,
    split_lines,
    normalised_lines,
    null_to_empty,
    index_range,
    word_ngram,
    remove_lines,
    words,
)
from riskloom.operators.lookups import LookupTable

SYMBOL_PATTERN = r"[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep.

    A line is boilerplate if it is above both line limits: it stands in more than
    ``max_line_documents`` documents of a host, and in more than ``max_line_percent`` of them.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_percent: float = 1.0
    max_boilerplate_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and with a verdict on each.

    Added are the ``text_measures`` of the text as it came, ``n_boilerplate_lines``,
    ``n_boilerplate_words`` and:

    - ``base_failed``: too few words, or too many of them in repeated windows.
    - ``depleted``: boilerplate was too large a share of the words, or left too few.
    - ``kept``: neither of these.

    ``host`` may be an expression, such as the host part of a URL; null is a host of its own. A
    null or empty text has no words, fails and stays as it is. Rows with the same id count as one
    document; they share a verdict only if they have the same text too. A row without an id is not
    counted but loses its host's boilerplate. A value at a limit passes. Texts of any length are
    read whole, other columns pass through, and no rows give no rows.
    """
    boilerplate = _find_boilerplate(docs, host, rules)
    measures = compute_text_metrics(F.col("text"), rules.repeat_window)
    return join_text_results(
        docs, boilerplate, partial(_quality_result_columns, rules), measures
    )


def compute_text_metrics(text: Column, repeat_window: int = 8) -> Column:
    """A struct of counts that describe one text.

    - ``n_words`` and ``word_chars``: the words and their code points.
    - ``n_symbols``: markup characters.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words in a run of ``repeat_window`` words that occurs more than once.
    """
    worded_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def measure(all_words: Column) -> Column:
        counts = (
            F.size(all_words),
            F.length(F.concat_ws("", all_words)),
            F.regexp_count(null_to_empty(text), F.lit(SYMBOL_PATTERN)),
            let(worded_lines, _count_duplicates),
            _count_repeated_words(all_words, repeat_window),
        )
        return F.struct(
            *[n.cast("bigint").alias(name) for name, n in zip(METRIC_COLUMNS, counts)]
        )

    return let(words(text), measure)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(all_words: Column, size: int) -> Column:
    """Hashes show cheaply that most texts repeat no window. The others' windows are sorted."""
    starts = index_range(F.size(all_words) - size + 1)

    def window(start: Column) -> Column:
        return word_ngram(all_words, start, size)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            before, after = (F.get(ordered, place + step)["window"] for step in (-1, 1))
            return (item["window"] == before) | (item["window"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def n_covered(ascending: Column) -> Column:
        steps = F.transform(
            ascending, lambda start, place: start - F.get(ascending, place - 1)
        )
        return F.aggregate(
            steps, F.lit(0), lambda total, step: total + F.least(step, F.lit(size))
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    windows = F.transform(
        starts,
        lambda start: F.struct(window(start).alias("window"), start.alias("start")),
    )
    exact = let(let(F.sort_array(windows), repeated_starts), n_covered)
    return F.when(let(hashes, _count_duplicates) > 0, exact).otherwise(0)


def _find_boilerplate(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    """Per text that has boilerplate: the ``line_numbers`` and the ``n_words`` in those lines."""
    hosted = docs.select(*text_key_columns(), F.xxhash64(host).alias("host"), "text")
    numbered = hosted.select(
        *TEXT_KEY,
        "host",
        F.posexplode(normalised_lines("text")).alias("line_no", "line"),
    )
    hashed = numbered.where(F.col("line") != "").withColumns(
        {"line": digest("line"), "n_words": F.regexp_count("line", F.lit(WORD_PATTERN))}
    )
    occurrences = with_salt(checkpoint_and_release_shuffle(hashed), "doc_id")

    per_salt = occurrences.groupBy("host", "line", "salt").agg(
        F.count_distinct("doc_id").alias("n_documents")
    )
    common = per_salt.withColumn(
        "n_documents", F.sum("n_documents").over(Window.partitionBy("line", "host"))
    ).where(F.col("n_documents") > rules.max_line_documents)
    host_sizes = hosted.groupBy("host").agg(
        F.count_distinct("doc_id").alias("host_documents")
    )
    frequent = (
        LookupTable(host_sizes, ["host"])
        .attach(common)
        .where(
            100 * F.col("n_documents")
            > rules.max_line_percent * F.col("host_documents")
        )
    )

    found = occurrences.join(frequent, ["line", "host", "salt"], "left_semi")
    per_text = found.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("line_no", "n_words")).alias("found")
    )
    return per_text.select(
        *TEXT_KEY,
        F.col("found.line_no").alias("line_numbers"),
        F.aggregate(
            "found.n_words", F.lit(0), lambda total, count: total + count
        ).alias("n_words"),
    )


def _quality_result_columns(
    rules: QualityRules, boilerplate: Column, measured: Column
) -> dict[str, Column]:
    n_words = measured["n_words"]
    n_lost = F.coalesce(boilerplate["n_words"], F.lit(0)).cast("bigint")
    n_lines = F.coalesce(F.array_size(boilerplate["line_numbers"]), F.lit(0)).cast(
        "bigint"
    )
    repetitive = 100 * measured["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | repetitive
    mostly_boilerplate = 100 * n_lost > rules.max_boilerplate_percent * n_words
    depleted = (n_lost > 0) & (
        mostly_boilerplate | (n_words - n_lost < rules.min_words)
    )
    return {
        "text": remove_lines("text", boilerplate["line_numbers"]),
        **{name: measured[name] for name in METRIC_COLUMNS},
        "n_boilerplate_lines": n_lines,
        "n_boilerplate_words": n_lost,
        "base_failed": base_failed,
        "depleted": depleted,
        # A filter on a conjunction would be split and pushed below the join, measuring texts again.
        "kept": ~F.greatest(base_failed, depleted),
    }
