"""Store a corpus as a flat array of token ids with Elias-Fano encoded document boundaries.

A store is a directory. The array is split into shards, each with two files under ``shards``:

- ``<name>.ids``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
- ``<name>.index``: two Elias-Fano sequences. The first holds the document boundaries in the token
  ids, the second each ``doc_id`` as an offset from the shard's first.

``manifest`` is a Parquet table with one row per shard. Each task attempt writes uniquely named
shards, and only those in the manifest belong to the store, so writes tolerate executor loss.
"""

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from riskloom.llm.elias_fano import EliasFano
from riskloom.llm.tokenizing import (
    ID,
    select_id_and_text,
    library_encoder,
    read_tokenizer_definition,
)
from riskloom.llm.workers import (
    Batches,
    create_file,
    to_binary_array,
    map_batches,
    open_file,
    chunk_ranges_by_size,
    rebatch_by_text_size,
)
from riskloom.session import get_parallelism
from riskloom.sources.folders import Folder

SHARD_TOKENS = 2**28
SHARD_DOCUMENTS = 2**19

_IDS_PER_READ = 2**21
_MANIFEST_SCHEMA = pa.schema(
    [
        ("shard", pa.string()),
        ("task_no", pa.int32()),
        ("shard_no", pa.int32()),
        ("id_type", pa.string()),
        ("first_doc_id", pa.int64()),
        ("last_doc_id", pa.int64()),
        ("n_documents", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write each text's token ids plus ``end_id`` in ``doc_id`` order and return the manifest.

    Texts are never truncated, and a null or empty text is stored as just ``end_id``. Every row is
    written: duplicate ids are ordered by text hash, and null ids come last. Other columns are
    ignored, and empty input yields an empty store. Fails if ``path`` already has a manifest.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    folder = Folder(spark, path)
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_batches(
        sorted_docs,
        _write_shards,
        from_arrow_schema(_MANIFEST_SCHEMA),
        folder_uri=(folder / "shards").uri,
        definition=definition,
        end_id=end_id,
        id_type="<u2" if max_token_id < 2**16 else "<u4",
        shard_tokens=shard_tokens,
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("task_no", "shard_no"))
    manifest = shards.withColumn("start", running_total - F.col("n_tokens")).drop(
        "task_no", "shard_no"
    )
    folder.write_table("manifest", manifest)
    return folder.read_table("manifest")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values. If ``doc_ids`` gives an inclusive
    ``(first, last)`` range, only the bytes of documents in that range are read.
    """
    folder = Folder(spark, path)
    shards = folder.read_table("manifest")
    if doc_ids:
        min_id, max_id = doc_ids
        shards = shards.where(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
    return map_batches(
        shards.repartition(max(min(shards.count(), get_parallelism(spark)), 1)),
        _read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        folder_uri=(folder / "shards").uri,
        wanted=doc_ids,
    )


def _write_shards(
    batches: Batches,
    folder_uri: str,
    definition: str,
    end_id: int,
    id_type: str,
    shard_tokens: int,
) -> Batches:
    text_batches = rebatch_by_text_size(batches)
    for shard_no, first_batch in zip(count(), text_batches):
        name, doc_ids, bounds = uuid.uuid4().hex, [], [np.zeros(1, np.int64)]
        with create_file(folder_uri, f"{name}.ids") as file:
            for texts in chain([first_batch], text_batches):
                ids, batch_bounds = library_encoder(definition).encode(
                    texts["text"], end_id
                )
                file.write(ids.astype(id_type))
                doc_ids.extend(texts["doc_id"].to_pylist())
                bounds.append(bounds[-1][-1] + batch_bounds[1:])
                if bounds[-1][-1] >= shard_tokens or len(doc_ids) >= SHARD_DOCUMENTS:
                    break
        non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
        with create_file(folder_uri, f"{name}.index") as file:
            file.write(EliasFano.encode(np.concatenate(bounds)).to_bytes())
            file.write(
                EliasFano.encode(
                    [doc_id - non_null_ids[0] for doc_id in non_null_ids]
                ).to_bytes()
            )
        shard = {
            "shard": name,
            "task_no": TaskContext.get().partitionId(),
            "shard_no": shard_no,
            "id_type": id_type,
            "first_doc_id": min(non_null_ids, default=None),
            "last_doc_id": max(non_null_ids, default=None),
            "n_documents": len(doc_ids),
            "n_tokens": bounds[-1][-1],
        }
        yield pa.RecordBatch.from_pylist([shard], _MANIFEST_SCHEMA)


def _read_shards(
    batches: Batches, folder_uri: str, wanted: tuple[int, int] | None
) -> Batches:
    for batch in batches:
        for shard in batch.to_pylist():
            yield from _read_shard(folder_uri, shard, wanted)


def _read_shard(
    folder_uri: str, shard: dict, wanted: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    with open_file(folder_uri, f"{shard['shard']}.index") as file:
        boundaries = EliasFano.read(file)
        id_offsets = EliasFano.read(file)
    base_id = shard["first_doc_id"]
    id_type = np.dtype(shard["id_type"])
    start_idx, end_idx = 0, shard["n_documents"]
    if wanted:
        start_idx = bisect_left(id_offsets, wanted[0] - base_id)
        end_idx = max(bisect_right(id_offsets, wanted[1] - base_id), start_idx)
    bounds = boundaries.select(start_idx, end_idx + 1).astype(np.int64)
    non_null_ids = [
        base_id + offset for offset in id_offsets.select(start_idx, end_idx).tolist()
    ]
    doc_ids = pa.array(
        non_null_ids + [None] * (end_idx - start_idx - len(non_null_ids)), pa.int64()
    )

    with open_file(folder_uri, f"{shard['shard']}.ids") as file:
        for start, stop in chunk_ranges_by_size(np.diff(bounds), _IDS_PER_READ):
            batch_bounds = bounds[start : stop + 1]
            n_ids = batch_bounds[-1] - batch_bounds[0]
            data = file.read_at(
                n_ids * id_type.itemsize, batch_bounds[0] * id_type.itemsize
            )
            ids = np.frombuffer(data, id_type, n_ids).astype(ID)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": shard["start"] + batch_bounds[:-1],
                    "n_tokens": np.diff(batch_bounds),
                    "ids": to_binary_array(ids, batch_bounds - batch_bounds[0]),
                }
            )
