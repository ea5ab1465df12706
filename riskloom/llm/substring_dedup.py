"""Remove passages duplicated from earlier documents, using seed-and-extend matching.

1. Winnowing selects the minimum-hash shingle in each window of ``min_words`` words as its anchor.
   Identical windows select the same anchor, and adjacent windows usually do, so only about a fifth
   of all positions are shuffled.
2. Anchors that occur more than once become seeds, and only the excerpts around them are retained.
   Each seed is joined only to its anchor's first occurrence, which keeps the pair count linear in
   the number of duplicates. The match is then extended word by word in both directions.
3. A window not covered by the extension may still match a window of another later seed. These few
   windows are compared with each other by digest, which makes the result exact.
4. Overlapping matches are merged into maximal repeats.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    TEXT_KEY,
    checkpoint_and_release_shuffle,
    text_key_columns,
    join_text_results,
    with_salt,
)
from riskloom.llm.text import digest, let, index_range, words
from riskloom.llm.winnowing import Anchors, Words, winnow, word_bounds
from riskloom.llm.workers import Batches, map_batches, rebatch_by_text_size
from riskloom.session import get_parallelism

_ANCHOR_SCHEMA = "anchor bigint, doc_id bigint, position int, salt int, last_salt int"
_EXCERPT_SCHEMA = (
    "doc_id bigint, text_hash bigint, offset int, text binary, seeds array<bigint>"
)
_CONTEXT_SCHEMA = (
    "doc_id bigint, text_hash bigint, anchor bigint, salt int, start int, n_before int, "
    "n_words int, context binary"
)
_MATCHES_TYPE = "array<struct<start: int, stop: int, window: binary>>"

# First seeds are replicated once per salt. Below this task count, merge salts to limit replication.
_TASKS_FOR_ALL_SALTS = 4096


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shingle_words: int = 5
) -> DataFrame:
    """Remove ``find_repeated_passages`` matches from ``text`` and add the word count ``n_removed``.

    Line breaks in the remaining text are preserved. Every row is returned, even if no words remain.
    Null, empty and short texts are left unchanged, as are rows with a null id, which are excluded
    from matching. Rows with the same id are not deduplicated against each other. Texts are never
    truncated, other columns pass through, and empty input yields empty output.
    """
    passages = checkpoint_and_release_shuffle(
        find_repeated_passages(docs, min_words, shingle_words)
    )
    remove_udf = F.arrow_udf(_remove_passages, "binary")

    def build_result_columns(matches: Column, _: Column) -> dict[str, Column]:
        affected_text = F.when(matches.isNotNull(), F.col("text").cast("binary"))
        deduped_text = remove_udf(
            affected_text, matches["starts"], matches["stops"]
        ).cast("string")
        return {
            "text": F.coalesce(deduped_text, "text"),
            "n_removed": F.coalesce(matches["n_words"], F.lit(0)),
        }

    return join_text_results(docs, passages, build_result_columns)


def find_repeated_passages(
    docs: DataFrame, min_words: int = 13, shingle_words: int = 5
) -> DataFrame:
    """Return the ``starts``, ``stops`` and total ``n_words`` of each text's maximal repeats.

    A word is repeated if it lies in a window of ``min_words`` words that also occurs in a document
    with a smaller ``doc_id``. ``shingle_words`` only affects performance: shorter shingles produce
    fewer anchors, but more of them match by chance.
    """
    if not 1 <= shingle_words <= min_words:
        raise ValueError(
            "A shingle needs at least one word and must fit into a window."
        )
    sizes = {"min_words": min_words, "shingle_words": shingle_words}
    texts = docs.select(*text_key_columns(), F.col("text").cast("binary")).dropna()
    seeded = texts.join(
        checkpoint_and_release_shuffle(_find_seeds(texts, sizes)), "doc_id"
    ).dropDuplicates(list(TEXT_KEY))
    excerpts = checkpoint_and_release_shuffle(
        map_batches(seeded, _extract_excerpts, _EXCERPT_SCHEMA, **sizes)
    )
    later_seeds, first_seeds = (
        map_batches(
            excerpts,
            _extract_seed_contexts,
            _CONTEXT_SCHEMA,
            of_first=of_first,
            **sizes,
        )
        for of_first in (False, True)
    )

    ranges = _extend_seeds(later_seeds, first_seeds, min_words)
    is_match = F.col("window").isNull()
    # A text's ranges are spread across tasks, so map-side aggregation would not shrink the shuffle.
    per_text = (
        ranges.repartition(*TEXT_KEY)
        .groupBy(*TEXT_KEY)
        .agg(
            F.collect_list(F.when(is_match, F.col("start"))).alias("starts"),
            F.collect_list(F.when(is_match, F.col("stop"))).alias("stops"),
            F.collect_list(F.when(~is_match, F.struct("start", "window"))).alias(
                "unreached"
            ),
        )
    )
    extended = checkpoint_and_release_shuffle(_merge_ranges(per_text))
    window_matches = _find_duplicate_windows(
        extended.select(*TEXT_KEY, F.inline("unreached"))
    ).select(*TEXT_KEY, F.array("start"), F.array(F.col("start") + min_words))
    all_matches = (
        extended.drop("unreached").where(F.size("starts") > 0).union(window_matches)
    )
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("starts", "stops")
    ]
    lengths = F.zip_with("starts", "stops", lambda start, stop: stop - start)
    n_words = F.aggregate(
        lengths, F.lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    return _merge_ranges(all_matches.groupBy(*TEXT_KEY).agg(*agg_exprs)).withColumn(
        "n_words", n_words
    )


def _find_seeds(texts: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Return the sorted ``seeds`` for each document.

    Each seed is packed into a bigint: the position in the high 32 bits, then the salt, and a flag
    in the lowest bit marking the anchor's first occurrence. A first seed carries the highest salt
    among its anchor's seeds.
    """
    # Salts depend on row order, which must be deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(*TEXT_KEY)
    anchors = map_batches(
        sorted_texts, _extract_salted_anchors, _ANCHOR_SCHEMA, **sizes
    )
    anchor_window = Window.partitionBy("anchor", "salt").orderBy("doc_id", "position")
    full_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seeds = anchors.withColumns(
        {
            "is_first": (F.col("salt") == 0)
            & (F.row_number().over(anchor_window) == 1),
            "n_slices": F.count("*").over(full_window),
            "last_salt": F.max("last_salt").over(full_window),
        }
    ).where("n_slices > 1 OR last_salt > 0")
    merge_factor = max(_TASKS_FOR_ALL_SALTS // get_parallelism(texts.sparkSession), 1)
    salt = F.floor(F.expr("if(is_first, last_salt, salt)") / merge_factor)
    seed = F.expr("shiftleft(bigint(position), 32) + int(is_first)") + 2 * salt
    # A document's seeds are spread across tasks, so map-side aggregation would not help.
    return (
        seeds.select("doc_id", seed.alias("seed"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("seed")).alias("seeds"))
    )


def _extract_salted_anchors(batches: Batches, **sizes: int) -> Batches:
    """Yield all anchors, using each anchor's occurrence number within its batch as the ``salt``.

    Only the first occurrence in a batch (salt 0) needs comparing with other batches; the rest are
    known to be seeds. This limits skew: even a hot anchor has at most one row per salt per batch.
    """
    for texts in rebatch_by_text_size(batches):
        anchors = winnow(Words.of(texts["text"]), **sizes)
        order = np.argsort(anchors.hash, kind="stable")
        group_starts = np.flatnonzero(
            np.append(True, np.diff(anchors.hash[order]) != 0)
        )
        counts = np.diff(group_starts, append=len(order))
        salts, last_salts = np.empty((2, len(order)), np.int32)
        salts[order] = np.arange(len(order)) - np.repeat(group_starts, counts)
        last_salts[order] = np.repeat(counts - 1, counts)
        yield pa.record_batch(
            {
                "anchor": anchors.hash,
                "doc_id": texts["doc_id"].take(anchors.text_no),
                "position": anchors.position,
                "salt": salts,
                "last_salt": last_salts,
            }
        )


def _locate_seeds(
    texts: pa.RecordBatch,
    all_words: Words,
    sizes: dict[str, int],
    of_first: bool | None = None,
) -> tuple[np.ndarray, Anchors]:
    """Return the texts' seeds and matching anchors, optionally only first or later occurrences."""
    anchors = winnow(all_words, **sizes)
    seeds = texts["seeds"].flatten().to_numpy()
    text_no = np.repeat(np.arange(len(texts)), texts["seeds"].value_lengths())
    seed_keys = text_no << 32 | seeds >> 32
    anchor_keys = anchors.text_no << 32 | anchors.position
    indices = np.searchsorted(anchor_keys, seed_keys)
    # A seed from another text with the same id may have no matching anchor in this one.
    is_selected = np.append(anchor_keys, -1)[indices] == seed_keys
    if of_first is not None:
        is_selected &= seeds & 1 == of_first
    return seeds[is_selected], Anchors(
        *[values[indices[is_selected]] for values in anchors]
    )


def _extract_excerpts(batches: Batches, **sizes: int) -> Batches:
    """Yield each span covered by seed windows as a separate text with its word ``offset``.

    Excerpts contain all of their seeds' windows, so winnowing them reproduces the same seeds.
    """
    for texts in rebatch_by_text_size(batches):
        all_words = Words.of(texts["text"])
        seeds, (_, text_no, _, start, stop) = _locate_seeds(texts, all_words, sizes)
        is_new_excerpt = (np.diff(text_no, prepend=-1) > 0) | (start > np.roll(stop, 1))
        first_idx = np.flatnonzero(is_new_excerpt)
        bounds = np.append(first_idx, len(seeds)).astype(np.int32)
        seed_offsets = np.repeat(
            start[first_idx].astype(np.int64) << 32, np.diff(bounds)
        )
        yield pa.record_batch(
            {
                **{name: texts[name].take(text_no[first_idx]) for name in TEXT_KEY},
                "offset": start[first_idx],
                "text": all_words.passages(
                    text_no[first_idx], start[first_idx], stop[bounds[1:] - 1]
                ),
                "seeds": pa.ListArray.from_arrays(bounds, seeds - seed_offsets),
            }
        )


def _extract_seed_contexts(batches: Batches, of_first: bool, **sizes: int) -> Batches:
    """Yield each seed with its context: the words of all windows that selected it.

    ``n_before`` is the number of context words preceding the seed.
    """
    for excerpts in rebatch_by_text_size(batches):
        all_words = Words.of(excerpts["text"])
        seeds, anchors = _locate_seeds(excerpts, all_words, sizes, of_first)
        yield pa.record_batch(
            {
                **{name: excerpts[name].take(anchors.text_no) for name in TEXT_KEY},
                "anchor": anchors.hash,
                "salt": seeds.astype(np.int32) >> 1,
                "start": excerpts["offset"].to_numpy()[anchors.text_no] + anchors.start,
                "n_before": anchors.position - anchors.start,
                "n_words": anchors.stop - anchors.start,
                "context": all_words.passages(
                    anchors.text_no, anchors.start, anchors.stop
                ),
            }
        )


def _extend_seeds(
    later_seeds: DataFrame, first_seeds: DataFrame, min_words: int
) -> DataFrame:
    """Extend later seeds into word ranges that match earlier documents.

    Windows not covered by the extension are also returned, with their digest in ``window``.
    """
    replicated_seeds = first_seeds.select(
        "anchor",
        F.explode(F.sequence(F.lit(0), "salt")).alias("salt"),
        *[
            F.col(name).alias(f"first_{name}")
            for name in ("doc_id", "n_before", "context")
        ],
    )

    def build_ranges(
        low: Column, high: Column, context_words: Column | None = None
    ) -> Column:
        def build_span(start: Column, stop: Column, window_digest: Column) -> Column:
            return F.struct(
                F.col("start") + start, F.col("start") + stop, window_digest
            )

        def build_uncovered_span(start: Column) -> Column:
            window_digest = digest(
                F.concat_ws(" ", F.slice(context_words, start + 1, min_words))
            )
            return build_span(start, start + min_words, window_digest)

        is_match = (high - low >= min_words) & (F.col("first_doc_id") < F.col("doc_id"))
        match = F.slice(
            F.array(build_span(low, high, F.lit(None))), 1, is_match.cast("int")
        ).cast(_MATCHES_TYPE)
        if context_words is None:
            return match
        starts = index_range(F.col("n_words") - min_words + 1)
        uncovered = F.filter(
            starts, lambda start: (start < low) | (start + min_words > high)
        )
        return F.concat(
            match, F.transform(uncovered, build_uncovered_span).cast(_MATCHES_TYPE)
        )

    def extend_match(contexts: Column) -> Column:
        sides = [
            (contexts[0], F.col("n_before")),
            (contexts[1], F.col("first_n_before")),
        ]
        n_left = _common_prefix_length(
            *[F.reverse(F.slice(side, 1, n_before)) for side, n_before in sides]
        )
        n_right = _common_prefix_length(
            *[F.slice(side, n_before + 1, F.size(side)) for side, n_before in sides]
        )
        match_bounds = F.array(F.col("n_before") - n_left, F.col("n_before") + n_right)
        return let(
            match_bounds, lambda bounds: build_ranges(bounds[0], bounds[1], contexts[0])
        )

    word_arrays = [
        words(F.col(name).cast("string")) for name in ("context", "first_context")
    ]
    ranges = F.when(
        F.col("context") == F.col("first_context"),
        build_ranges(F.lit(0), F.col("n_words")),
    ).otherwise(let(F.array(*word_arrays), extend_match))
    return later_seeds.join(replicated_seeds, ["anchor", "salt"]).select(
        *TEXT_KEY, F.inline(ranges)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the rows of ``windows`` whose digest also appears with a smaller ``doc_id``."""
    salted = with_salt(windows, "doc_id")
    per_salt = salted.groupBy("window", "salt").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
    )
    shared_windows = per_salt.withColumn(
        "first_doc_id", F.min("first_doc_id").over(Window.partitionBy("window"))
    ).where("last_doc_id > first_doc_id")
    duplicates = salted.join(shared_windows, ["window", "salt"]).where(
        "doc_id > first_doc_id"
    )
    return duplicates.select(*windows.columns)


def _merge_ranges(per_text: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges in ``starts`` and ``stops``.

    With both arrays sorted independently, a gap occurs wherever a start exceeds the previous stop.
    """
    sorted_df = per_text.withColumns(
        {"lows": F.sort_array("starts"), "highs": F.sort_array("stops")}
    )

    def has_gap_before(i: Column) -> Column:
        return F.coalesce(F.get("lows", i) > F.get("highs", i - 1), F.lit(True))

    merged = {
        "starts": F.filter("lows", lambda _, i: has_gap_before(i)),
        "stops": F.filter("highs", lambda _, i: has_gap_before(i + 1)),
    }
    return sorted_df.withColumns(merged).drop("lows", "highs")


def _remove_passages(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    deduped_texts = [
        (
            _remove_word_ranges(text.as_py(), row_starts.as_py(), row_stops.as_py())
            if text.is_valid
            else None
        )
        for text, row_starts, row_stops in zip(texts, starts, stops)
    ]
    return pa.array(deduped_texts, pa.binary())


def _remove_word_ranges(text: bytes, starts: list[int], stops: list[int]) -> bytes:
    """Remove the given word ranges and their trailing spaces from the text."""
    word_starts, word_ends = word_bounds(np.frombuffer(text, np.uint8), [0, len(text)])
    part_starts = word_ends[np.subtract(stops, 1)]
    part_ends = [*word_starts[starts], len(text)]
    later_parts = [
        text[low:high].lstrip(b" ") for low, high in zip(part_starts, part_ends[1:])
    ]
    return b"".join([text[: part_ends[0]], *later_parts])
