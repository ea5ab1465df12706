"""Pack documents into fixed-capacity training sequences without unnecessary splits.

Document pieces are hash-partitioned into partitions of bounded size, and each partition is packed
with best-fit decreasing. Dual feasible functions (Fekete and Schepers, 2001) give a lower bound on
a partition's sequence count, so a packing that meets the bound is certified optimal. Underfilled
sequences from the remaining partitions are reshuffled and their pieces repacked.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import checkpoint_and_release_shuffle, unique_column_name
from riskloom.llm.tokenizing import (
    select_id_and_text,
    library_encoder,
    read_tokenizer_definition,
)
from riskloom.llm.workers import (
    Batches,
    to_binary_array,
    map_batches,
    ship_library,
    rebatch_by_text_size,
)

PIECES_PER_PARTITION = 20_000
MAX_ROUNDING_STEPS = 20

_ROUND_SCHEMA = (
    "item bigint, draw bigint, length bigint, sequence_id bigint, offset bigint, "
    "sequence_draw bigint, is_open boolean, partition bigint, lower_bound bigint"
)


class PackingResult(NamedTuple):
    """The packed ``pieces``, and optimality ``certificates`` per ``round`` and ``partition``.

    Each certificate holds the partition's ``n_pieces``, ``n_sequences`` and ``lower_bound``.
    """

    pieces: DataFrame
    certificates: DataFrame


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split only if it exceeds ``capacity``.

    Output rows have ``doc_id``, a zero-based ``piece`` index, the ``start`` offset in the document,
    ``length`` and the token ``ids`` as little-endian uint32. Only a document's first piece can be
    shorter than the capacity. A null or empty text yields only ``end_id``. Rows are chunked
    independently, even if their id is null or duplicated. Other columns are ignored, and empty
    input produces empty output.
    """
    return map_batches(
        select_id_and_text(docs),
        _chunk_documents,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        definition=read_tokenizer_definition(tokenizer_path),
        end_id=end_id,
        capacity=capacity,
    )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_exchanges: int = 3,
) -> PackingResult:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    A sequence's pieces are contiguous from offset 0. Exchange rounds never increase the sequence
    count, and stop once every partition is certified optimal or a round brings no improvement.
    They use only the lengths; other columns pass through. Every row is packed, including
    duplicates and rows with a null id, and ties are broken by a hash of ``doc_id`` and ``piece``.
    A length that is null or outside ``[1, capacity]`` raises an error. Empty input produces empty
    output.
    """
    ship_library(pieces.sparkSession)
    item_col = unique_column_name(pieces, "item")
    # Checkpoint to keep the generated ids stable. A sequence uses the id of its first piece.
    pieces_with_id = checkpoint_and_release_shuffle(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, F.monotonically_increasing_id()
        )
    )
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("bigint")
    ).otherwise(F.raise_error(f"A piece's length must be from 1 to {capacity}."))
    piece_hash = F.xxhash64("doc_id", "piece")
    pending = pieces_with_id.select(
        F.col(item_col).alias("item"),
        piece_hash.alias("draw"),
        length.alias("length"),
        F.col(item_col).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        piece_hash.alias("sequence_draw"),
    ).where(F.col("length") < capacity)

    rounds = _run_packing_rounds(pending, capacity, partition_pieces, max_exchanges)
    placements = reduce(
        DataFrame.union,
        [packed.where("NOT is_open") for packed in rounds[:-1]],
        rounds[-1],
    )
    packed_pieces = pieces_with_id.join(
        placements.select(F.col("item").alias(item_col), "sequence_id", "offset"),
        item_col,
    )
    full_pieces = pieces_with_id.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col(item_col), "offset": F.lit(0)}
    )
    certificates = reduce(
        DataFrame.union, map(_build_certificates, rounds, range(len(rounds)))
    )
    partial_pieces = packed_pieces.where(F.col("length") < capacity)
    return PackingResult(
        full_pieces.unionByName(partial_pieces).drop(item_col), certificates
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, collecting the pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, in order, to the fullest sequence with enough residual capacity.

    Returns, for each piece, the index of its sequence's first piece and its own offset.
    """
    residuals: list[int] = []
    sequences_by_residual = defaultdict(list)
    first_indices, offsets = [], []
    for piece_idx, length in enumerate(lengths.tolist()):
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            first_idx, residual = piece_idx, capacity
        else:
            residual = residuals[best_fit_idx]
            first_idx = sequences_by_residual[residual].pop()
            if not sequences_by_residual[residual]:
                del residuals[best_fit_idx]
        first_indices.append(first_idx)
        offsets.append(capacity - residual)
        if not sequences_by_residual[residual - length]:
            insort(residuals, residual - length)
        sequences_by_residual[residual - length].append(first_idx)
    return np.array(first_indices, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    A dual feasible function transforms lengths so that any feasible set stays feasible. The
    transformed total divided by the transformed capacity is then a lower bound. Two families are
    composed here: rounding down to k steps, and ignoring lengths below a threshold while counting
    those above ``capacity - threshold`` as a full sequence.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def round_sizes(steps: int) -> np.ndarray:
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        return np.where(remainder == 0, steps * sizes, quotient * capacity)

    def compute_bound(weights: np.ndarray) -> int:
        prefix_sums = np.append(0, np.cumsum(counts * weights))
        medium_weight = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        return int((n_large - (-medium_weight // weights[capacity])).max())

    return max(
        map(compute_bound, [sizes, *map(round_sizes, range(1, MAX_ROUNDING_STEPS + 1))])
    )


def _run_packing_rounds(
    pending: DataFrame, capacity: int, partition_pieces: int, max_exchanges: int
) -> list[DataFrame]:
    """Run the initial packing and repack open sequences, returning one DataFrame per round."""
    rounds: list[DataFrame] = []
    n_pieces = n_sequences = pending.count()
    while True:
        n_partitions = max(-(-n_pieces // partition_pieces), 1)
        # Partition by sequence, so a partition can keep the existing packing if repacking is worse.
        partition = F.pmod(
            F.xxhash64("sequence_draw", F.lit(len(rounds))), F.lit(n_partitions)
        )
        grouped = pending.withColumn("partition", partition).groupBy("partition")
        packed = checkpoint_and_release_shuffle(
            grouped.applyInArrow(
                lambda pieces: _repack_partition(pieces, capacity), _ROUND_SCHEMA
            )
        )
        rounds.append(packed)

        is_first_piece = F.col("offset") == 0
        is_open = F.col("is_open")
        n_sequences_after, n_open_pieces, n_open_sequences = packed.agg(
            F.count_if(is_first_piece),
            F.count_if(is_open),
            F.count_if(is_first_piece & is_open),
        ).first()
        no_improvement = len(rounds) > 1 and n_sequences_after == n_sequences
        if (
            not n_open_pieces
            or no_improvement
            or n_partitions == 1
            or len(rounds) > max_exchanges
        ):
            return rounds
        pending = packed.where(is_open)
        n_pieces = n_open_pieces
        n_sequences = n_open_sequences


def _repack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition unless that needs more sequences, and flag pieces for the next round."""
    longest_first = [
        ("length", "descending"),
        ("draw", "ascending"),
        ("item", "ascending"),
    ]
    pieces = pieces.sort_by(longest_first)
    lengths, item_ids, piece_hashes = (
        pieces[name].to_numpy() for name in ("length", "item", "draw")
    )
    first_indices, offsets = pack_best_fit(lengths, capacity)
    placement = item_ids[first_indices], offsets, piece_hashes[first_indices]
    if np.sum(offsets == 0) > np.sum(pieces["offset"].to_numpy() == 0):
        placement = [
            pieces[name].to_numpy()
            for name in ("sequence_id", "offset", "sequence_draw")
        ]
    sequence_ids, offsets, sequence_hashes = placement

    _, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    is_underfilled = np.bincount(sequence_indices, lengths) < capacity
    bound = lower_bound(lengths, capacity)
    return pa.table(
        {
            "item": item_ids,
            "draw": piece_hashes,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "sequence_draw": sequence_hashes,
            "is_open": is_underfilled[sequence_indices] & (len(is_underfilled) > bound),
            "partition": pieces["partition"],
            "lower_bound": np.full(len(item_ids), bound),
        }
    )


def _build_certificates(packed: DataFrame, round_no: int) -> DataFrame:
    return packed.groupBy(F.lit(round_no).alias("round"), "partition").agg(
        F.count("*").alias("n_pieces"),
        F.count_if(F.col("offset") == 0).alias("n_sequences"),
        F.max("lower_bound").alias("lower_bound"),
    )


def _chunk_documents(
    batches: Batches, definition: str, end_id: int, capacity: int
) -> Batches:
    for batch in rebatch_by_text_size(batches):
        token_ids, doc_offsets = library_encoder(definition).encode(
            batch["text"], end_id
        )
        n_pieces = -(-np.diff(doc_offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        n_remaining = np.cumsum(n_pieces)[doc_indices] - 1 - np.arange(len(doc_indices))
        piece_offsets = np.append(
            0, doc_offsets[doc_indices + 1] - n_remaining * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": (n_pieces[doc_indices] - 1 - n_remaining).astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(token_ids, piece_offsets),
            }
        )
