"""Licence notice detection using only built-in Spark functions.

Phrases match exact token sequences. Templates also match reworded, reordered and rewrapped
notices: a block of text matches if it contains enough of a template's distinct tokens. Template
matching is an exact set-similarity join with the prefix, length and positional filters of PPJoin
(Xiao et al., 2008).
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import TEXT_KEY, text_key_columns, join_text_results
from riskloom.llm.text import (
    ascii_lower,
    let,
    null_to_empty,
    index_range,
    word_ngram,
    words,
)
from riskloom.operators.lookups import local_table
from riskloom.session import checkpoint

LicenseNotices = Sequence[tuple[str, str]]

# List separators individually: Java regex character classes use a lookup table for single
# characters, but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
TOKEN_PATTERN = f"[^{_SEPARATORS}]+"

# A block is a sentence. It may span multiple lines, but ends at an empty line.
BLOCK_END_PATTERN = r"[.!?]\s|\n\r?\n"

# (label, phrase) pairs, where the phrase names the licence.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

# (label, template) pairs, where the template is a licence name or a standard notice sentence.
TEMPLATES = (
    *PHRASES,
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame,
    phrases: LicenseNotices = PHRASES,
    templates: LicenseNotices = TEMPLATES,
    min_containment: float = 0.9,
) -> DataFrame:
    """Annotate ``docs`` with the licences detected in each text.

    ``phrases`` and ``templates`` are (label, text) pairs. Tokens are runs of digits, letters and
    non-ASCII characters, with ASCII letters lowercased. Adds these columns:

    - ``n_words`` and ``n_base``: the number of tokens and of phrase matches.
    - ``first_word`` and ``last_word``: the zero-based token offsets of the first and last phrase
      matches, or null.
    - ``base_labels``: the sorted labels of the matched phrases.
    - ``labels``: ``base_labels`` plus all labels from ``find_matching_blocks``, including ties.
    - ``score``: the highest containment, which is 1 for a phrase match and 0 if nothing matches.

    Rows are scanned independently, even if their id is null or duplicated. A null or empty text
    has no tokens or labels. Texts are never truncated, other columns pass through, and empty input
    produces empty output.
    """
    template_matches = (
        find_matching_blocks(docs, templates, min_containment)
        .groupBy(*TEXT_KEY)
        .agg(
            F.collect_set("label").alias("labels"), F.max("containment").alias("score")
        )
    )
    candidate_text = F.when(
        F.col("text").rlike(_build_phrase_pattern(phrases)), ascii_lower("text")
    )
    phrase_matches = let(
        words(candidate_text, TOKEN_PATTERN),
        lambda tokens: _find_phrase_matches(tokens, phrases),
    )
    measures = F.struct(
        F.size(words("text", TOKEN_PATTERN)).alias("n_words"),
        phrase_matches.alias("places"),
    )
    return join_text_results(docs, template_matches, _license_summary_columns, measures)


def find_matching_blocks(
    docs: DataFrame,
    templates: LicenseNotices = TEMPLATES,
    min_containment: float = 0.9,
    block_end: str = BLOCK_END_PATTERN,
) -> DataFrame:
    """Find all (block, template) pairs with a ``containment`` of at least ``min_containment``.

    Containment is the fraction of the template's distinct tokens present in the block. Rows also
    have the text key, the zero-based ``block_no`` and ``template_no``, and the template's ``label``.

    With tokens ordered by document frequency, a matching block must contain one of the template's
    rarest tokens, its prefix. Only prefix tokens are indexed, so ordinary text yields no
    candidates. The index scales with the templates and is small enough to broadcast. Each text is
    read once and never shuffled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    labelled_token_sets = [(label, set(_tokens(text))) for label, text in templates]
    token_sets = [tokens for _, tokens in labelled_token_sets]
    doc_tokens = checkpoint(
        _extract_template_tokens(docs, token_sets, min_containment, block_end)
    )
    token_order = _sort_by_document_frequency(doc_tokens, set().union(*token_sets))
    prefix_index = local_table(
        docs.sparkSession,
        _build_prefix_index(labelled_token_sets, token_order, min_containment),
        "token string, rest int, needed int, template_no int, label string, template array<string>",
    )

    blocks = doc_tokens.select(*TEXT_KEY, F.inline("blocks"))
    prefix_matches = blocks.withColumn("token", F.explode("block")).join(
        F.broadcast(prefix_index), "token"
    )
    length_filtered = prefix_matches.where(F.size("block") >= F.col("needed"))

    ordered_block = F.array_intersect(F.lit(token_order).cast("array<string>"), "block")
    block_suffix_size = (
        F.size("block") - F.array_position(ordered_block, F.col("token")) + 1
    )
    # Positional filter: both sides need enough tokens left, starting at their first common token.
    # This also acts as the prefix filter for the block.
    candidates = length_filtered.where(
        F.least(block_suffix_size, "rest") >= F.col("needed")
    )

    overlap = F.array_intersect("template", "block")
    verified = candidates.where(
        (F.size(overlap) >= F.col("needed")) & (F.get(overlap, 0) == F.col("token"))
    )
    containment = (F.size(overlap) / F.size("template")).alias("containment")
    return verified.select(*TEXT_KEY, "block_no", "template_no", "label", containment)


def _tokens(text: str) -> list[str]:
    tokens = re.findall(TOKEN_PATTERN, text.encode().lower().decode())
    if not tokens:
        raise ValueError(f"A notice needs at least one word: {text!r}")
    return tokens


def _min_overlap(tokens: set[str], min_containment: float) -> int:
    """Return the minimum number of template tokens a block must contain to match."""
    return math.ceil(Fraction(str(min_containment)) * len(tokens))


def _extract_template_tokens(
    docs: DataFrame,
    token_sets: Sequence[set[str]],
    min_containment: float,
    block_end: str,
) -> DataFrame:
    """Filter each text to the template vocabulary, since other tokens cannot add to an overlap.

    ``known`` holds these tokens for the whole text, and ``blocks`` for each block that may be long
    enough to match. Texts below the minimum overlap for every template are not split into blocks.
    """
    vocabulary = sorted(set().union(*token_sets))
    min_overlaps = [_min_overlap(tokens, min_containment) for tokens in token_sets]
    if all(token.isascii() for token in vocabulary):
        # ``lower`` is much faster and can add ASCII tokens but never lose any, provided the
        # locale-sensitive "I" is replaced first.
        lowered = F.lower(F.replace("text", F.lit("I"), F.lit("i")))
    else:
        lowered = ascii_lower("text")
    known_tokens = F.array_intersect(
        words(lowered, TOKEN_PATTERN), F.lit(vocabulary).cast("array<string>")
    )
    has_min_overlap = F.zip_with(
        F.lit([sorted(tokens) for tokens in token_sets]).cast("array<array<string>>"),
        F.lit(min_overlaps).cast("array<int>"),
        lambda template, min_overlap: F.size(F.array_intersect("known", template))
        >= min_overlap,
    )

    def tokenize_block(block: Column, block_no: Column) -> Column:
        tokens = F.filter(
            words(block, TOKEN_PATTERN), lambda token: token.isin(vocabulary)
        )
        return F.struct(
            block_no.alias("block_no"), F.array_distinct(tokens).alias("block")
        )

    all_blocks = F.transform(
        F.split(null_to_empty(ascii_lower("text")), block_end), tokenize_block
    )
    blocks = F.filter(
        all_blocks, lambda entry: F.size(entry["block"]) >= min(min_overlaps, default=1)
    )
    return docs.select(*text_key_columns(), "text", known_tokens.alias("known")).select(
        *TEXT_KEY,
        "known",
        F.when(F.array_contains(has_min_overlap, True), blocks).alias("blocks"),
    )


def _sort_by_document_frequency(
    doc_tokens: DataFrame, vocabulary: set[str]
) -> list[str]:
    """Sort the template vocabulary by ascending document frequency across the corpus."""
    tokens = doc_tokens.select(F.explode("known").alias("token"))
    counts = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _build_prefix_index(
    labelled_token_sets: Sequence[tuple[str, set[str]]],
    token_order: Sequence[str],
    min_containment: float,
) -> list[tuple]:
    """Build one row per template and prefix token, with the suffix size starting at that token."""
    entries = []
    for template_no, (label, tokens) in enumerate(labelled_token_sets):
        ordered = [token for token in token_order if token in tokens]
        min_overlap = _min_overlap(tokens, min_containment)
        for position, token in enumerate(ordered[: len(ordered) - min_overlap + 1]):
            entries.append(
                (
                    token,
                    len(ordered) - position,
                    min_overlap,
                    template_no,
                    label,
                    ordered,
                )
            )
    return entries


def _build_phrase_pattern(phrases: LicenseNotices) -> str:
    """Build a regex to prefilter texts for any phrase. Java's ``(?i)`` is ASCII-only."""
    separator = f"[{_SEPARATORS}]++"
    return "(?i)" + "|".join(separator.join(_tokens(text)) for _, text in phrases)


def _find_phrase_matches(tokens: Column, phrases: LicenseNotices) -> Column:
    """Return the ``start`` token offset and ``label`` of every phrase match."""
    no_matches = F.array().cast("array<struct<start: int, label: string>>")

    def match_phrase(label: str, phrase: list[str]) -> Column:
        def matches_at(start: Column) -> Column:
            return word_ngram(tokens, start, len(phrase)) == " ".join(phrase)

        def build_match(start: Column) -> Column:
            return F.struct(start.alias("start"), F.lit(label).alias("label"))

        matches = F.transform(
            F.filter(index_range(F.size(tokens)), matches_at), build_match
        )
        return F.when(
            F.array_contains(tokens, max(phrase, key=len)), matches
        ).otherwise(no_matches)

    return F.concat(
        no_matches, *[match_phrase(label, _tokens(text)) for label, text in phrases]
    )


def _license_summary_columns(matched: Column, measured: Column) -> dict[str, Column]:
    phrase_matches = measured["places"]
    base_labels = F.sort_array(F.array_distinct(phrase_matches["label"]))
    labels = F.sort_array(F.array_union(base_labels, matched["labels"]))
    return {
        "n_words": measured["n_words"].cast("bigint"),
        "n_base": F.size(phrase_matches).cast("bigint"),
        "first_word": F.array_min(phrase_matches["start"]).cast("bigint"),
        "last_word": F.array_max(phrase_matches["start"]).cast("bigint"),
        "base_labels": base_labels,
        "labels": F.coalesce(labels, base_labels),
        "score": F.coalesce(
            F.when(F.size(phrase_matches) > 0, 1.0), matched["score"], F.lit(0.0)
        ),
    }
