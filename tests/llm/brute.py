"""Brute-force reference implementations of the corpus operators."""

import re
import string
import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import xxhash
from tokenizers import Tokenizer

ASCII_WHITESPACE = " \t\n\v\f\r"

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def sliding_windows(items: list, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def find_connected_components(edges) -> dict:
    """Map each node to the smallest id in its connected component."""
    edges = list(edges)
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = sliding_windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def simhash_groups(rows, max_distance: int = 3) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    pairs = combinations([row for row in fingerprints if row[0] is not None], 2)
    roots = find_connected_components(
        (a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance
    )
    return [
        (doc_id, simhash, roots.get(doc_id, doc_id)) for doc_id, simhash in fingerprints
    ]


def line_dedup(rows, min_documents: int = 2) -> list[tuple]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for key in map(_normalize_line, (text or "").split("\n")):
            if doc_id is not None and len(key) >= 10:
                doc_ids_by_line[key].add(doc_id)

    def should_keep_line(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[_normalize_line(line)]
        return doc_id is None or len(doc_ids) < min_documents or doc_id == min(doc_ids)

    results = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep_line(doc_id, line)]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def substring_dedup(rows, window_size: int = 13) -> list[tuple]:
    min_doc_id_by_window = {}
    for doc_id, text, *_ in rows:
        for window in (
            sliding_windows(words(text), window_size) if doc_id is not None else []
        ):
            min_doc_id_by_window[window] = min(
                doc_id, min_doc_id_by_window.get(window, doc_id)
            )
    results = []
    for doc_id, text, *_ in rows:
        removed_positions = set()
        for start, window in enumerate(sliding_windows(words(text), window_size)):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + window_size))
        kept_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        results.append((doc_id, " ".join(kept_words), len(removed_positions)))
    return results


def text_measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 8))
    duplicate_starts = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if ngram_counts[ngram] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in duplicate_starts for offset in range(8)}),
    )


def compute_quality_metrics(rows) -> list[tuple]:
    doc_ids_by_host_line = defaultdict(set)
    doc_ids_by_host = defaultdict(set)
    for doc_id, text, host in rows:
        doc_ids_by_host[host] |= {doc_id} - {None}
        for key in filter(None, map(_normalize_line, (text or "").split("\n"))):
            doc_ids_by_host_line[host, key] |= {doc_id} - {None}
    results = []
    for doc_id, text, host in rows:
        max_doc_freq = max(5, len(doc_ids_by_host[host]) / 100)
        lines = (text or "").split("\n")
        cleaned_text = "\n".join(
            line
            for line in lines
            if len(doc_ids_by_host_line[host, _normalize_line(line)]) <= max_doc_freq
        )
        metrics = text_measures(text)
        n_words = metrics[0]
        n_remaining = len(words(cleaned_text))
        base_failed = n_words < 20 or 100 * metrics[4] > 30 * n_words
        is_kept = not base_failed and n_remaining >= 20 and 2 * n_remaining >= n_words
        results.append((doc_id, text and cleaned_text, *metrics, base_failed, is_kept))
    return results


def cluster_by_embedding(rows, min_cosine: float = 0.9) -> list[tuple]:
    unit_vectors = {}
    for row_no, (vec_id, vector) in enumerate(rows):
        values = np.array(vector or [], np.float32).astype(float)
        if vec_id is not None and np.isfinite(values).all() and values.any():
            unit_vectors[row_no] = values / np.linalg.norm(values)
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(unit_vectors.items(), 2)
        if len(x) == len(y) and x @ y >= min_cosine
    ]
    degrees = Counter(row_no for edge in edges for row_no in edge)
    roots = find_connected_components((rows[a][0], rows[b][0]) for a, b in edges)
    return [
        (
            vec_id,
            degrees[row_no],
            roots.get(vec_id, vec_id),
            roots.get(vec_id, vec_id) == vec_id,
        )
        for row_no, (vec_id, _) in enumerate(rows)
    ]


@cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_text(path: str, text: str | None) -> list[int]:
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def _normalize_line(line: str) -> str:
    return lower(line.strip(ASCII_WHITESPACE))
