"""Column expressions for words and lines. A null text counts as an empty one."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """The text, or the empty string for null."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """The array of all matches of ``pattern``, by default the runs between ASCII blanks."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def split_lines(text: Column | str) -> Column:
    """The array of lines. An empty text has one, and a final line break starts another."""
    return F.split(null_to_empty(text), "\n")


def ascii_lower(text: Column | str) -> Column:
    """The text with A to Z in lower case and every other letter as it is."""
    is_ascii = F.length(text) == F.octet_length(text)
    letter_by_letter = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(letter_by_letter)


def normalised_lines(text: Column | str) -> Column:
    """The lines in the form in which they are compared: without outer blanks, in lower case."""
    return F.transform(
        split_lines(text),
        lambda line: let(F.btrim(line, F.lit(ASCII_WHITESPACE)), ascii_lower),
    )


def remove_lines(text: Column | str, line_numbers: Column) -> Column:
    """The text less the lines with the given numbers, from 0. Null numbers leave it untouched."""

    def remaining(all_lines: Column) -> Column:
        kept = F.array_except(index_range(F.size(all_lines)), line_numbers)
        return F.array_join(F.transform(kept, lambda line_no: all_lines[line_no]), "\n")

    return F.when(
        line_numbers.isNotNull(), let(split_lines(text), remaining)
    ).otherwise(F.coalesce(text))


def digest(text: Column | str) -> Column:
    """16 bytes that stand in for a text. Among a corpus's lines, hashes of 8 would collide."""
    return F.unhex(F.md5(text))


def index_range(count: Column) -> Column:
    """The array 0, 1, ... of length ``count``, which is empty unless that is positive."""
    nothing = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(nothing)


def word_ngram(all_words: Column, start: Column, size: int) -> Column:
    """Up to ``size`` words from position ``start`` on, joined by spaces.

    Inside a lambda, ``slice`` copies the whole array first, which is quadratic in a text's length.
    """
    return F.concat_ws(" ", *[F.get(all_words, start + step) for step in range(size)])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression that a lambda refers to is otherwise computed again for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
