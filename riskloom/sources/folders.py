"""Output folders on any file system that Spark can write to.

Nothing is overwritten or deleted. Data is replaced by writing a new numbered version, which becomes
visible only once its completion marker is written, so a job can safely stop at any point.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from riskloom.functions.sqltext import quoted
from riskloom.session import new_shared_path, run_concurrently, get_parallelism

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"
MAX_BUCKETS = 100_000

_VERSION_PATTERN = re.compile(r"v(\d+)")
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}


class MissingOutputError(FileNotFoundError):
    """Raised when a required table, manifest or model has not been saved."""


class Folder:
    """A folder containing tables, JSON manifests and subfolders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _qualified(self):
        return self._files.makeQualified(self._location)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for use by other machines and libraries."""
        return self._qualified.toUri().toASCIIString()

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or None for remote storage such as S3."""
        uri = self._qualified.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._location)

    def fingerprint(self) -> dict[str, Any]:
        """Return the size, file count and modification time, used to detect input changes."""
        summary = self._files.getContentSummary(self._location)
        return {
            "bytes": summary.getLength(),
            "files": summary.getFileCount(),
            "modified": self._files.getFileStatus(self._location).getModificationTime(),
        }

    def create(self, content: bytes) -> None:
        """Write a small file at this path, failing if it already exists."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_table(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a new table, saving its schema in a manifest so text formats keep their types."""
        table = self / name
        writer = df.write.format(file_format).options(
            **_FORMAT_OPTIONS.get(file_format, {})
        )
        writer.partitionBy(*partition_by).save(table.path)
        metadata = {"format": file_format, "schema": df.schema.jsonValue()}
        table.write_manifest("_table", {**metadata, "partition_by": list(partition_by)})

    def write_bucketed(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
        source: Folder | None = None,
    ) -> None:
        """Write a new Parquet table bucketed by ``keys``, so later joins need not shuffle it.

        For a partitioned table, this applies only when joining one ``read_partition`` at a time.
        ``source`` is the table that ``df`` is a projection of. If it has the same bucketing, each
        of its files already holds a single bucket, so the write also skips the shuffle.
        """
        table = self / name
        n_buckets = min(get_parallelism(self.spark), MAX_BUCKETS)
        source_metadata = source.read_manifest("_table") if source else {}
        if (source_metadata.get("n_buckets"), source_metadata.get("keys")) != (
            n_buckets,
            list(keys),
        ):
            df = df.repartition(n_buckets, *keys)
        writer = df.write.bucketBy(n_buckets, *keys).sortBy(*keys)
        with _temporary_catalog_table(df.sparkSession) as temp_table_name:
            location = table._qualified.toString()
            writer.saveAsTable(
                temp_table_name, "parquet", partitionBy=partition_by, path=location
            )
        metadata = {
            "format": "parquet",
            "schema": df.schema.jsonValue(),
            "parts": partition_by,
        }
        table.write_manifest(
            "_table", {**metadata, "n_buckets": n_buckets, "keys": list(keys)}
        )

    def write_tables(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> None:
        """Write several new tables concurrently. Callables are also evaluated concurrently."""

        def write(name: str) -> None:
            table = tables[name]
            self.write_table(name, table() if callable(table) else table)

        run_concurrently(self.spark, *[partial(write, name) for name in tables])

    def read_table(self, name: str) -> DataFrame:
        """Read a table with the schema and column order it was written with."""
        table = self / name
        metadata = table.read_manifest("_table")
        schema = StructType.fromJson(metadata["schema"])
        if "n_buckets" in metadata and not metadata.get("parts"):
            return table._read_bucketed(schema, metadata["n_buckets"], metadata["keys"])
        options = _FORMAT_OPTIONS.get(metadata["format"], {})
        # multiLine makes files unsplittable, so use it only if string columns could hold newlines.
        data_fields = [
            field
            for field in schema
            if field.name not in metadata.get("partition_by", ())
        ]
        if metadata["format"] == "csv" and StringType() in [
            field.dataType for field in data_fields
        ]:
            options = {**options, "multiLine": "true"}
        df = self.spark.read.load(table.path, metadata["format"], schema, **options)
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def table_format(self, name: str) -> str:
        """Return the file format in which a table was written."""
        return (self / name).read_manifest("_table")["format"]

    def read_partition(self, name: str, column: str, value: str) -> DataFrame:
        """Read the ``column=value`` partition of a table, without the partition column."""
        metadata = (self / name).read_manifest("_table")
        partition = self / name / f"{column}={value}"
        if "n_buckets" in metadata and partition.exists():
            fields = [
                field
                for field in StructType.fromJson(metadata["schema"])
                if field.name != column
            ]
            return partition._read_bucketed(
                StructType(fields), metadata["n_buckets"], metadata["keys"]
            )
        df = self.read_table(name)
        return df.where(df[column] == value).drop(column)

    def write_manifest(self, name: str, content: dict[str, Any]) -> None:
        """Write ``content`` to a new ``<name>.json`` manifest."""
        (self / f"{name}.json").create(json.dumps(content, indent=2).encode())

    def read_manifest(self, name: str) -> dict[str, Any]:
        """Read and parse the ``<name>.json`` manifest."""
        file = self / f"{name}.json"
        if not file.exists():
            raise MissingOutputError(
                f"{self.path} is missing or incomplete: it has no {name}.json"
            )
        stream = file._files.open(file._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def new_version(self) -> Iterator[Folder]:
        """Yield the next version's folder and commit it if the block exits without an error."""
        version = self._version(max(self._version_numbers(), default=0) + 1)
        yield version
        (version / FINISHED_MARKER).create(b"")

    def finished_versions(self) -> Iterator[Folder]:
        """Yield the committed versions, newest first, skipping partially written ones."""
        for version_no in sorted(self._version_numbers(), reverse=True):
            version = self._version(version_no)
            if (version / FINISHED_MARKER).exists():
                yield version

    def current_version(self) -> Folder | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.finished_versions(), None)

    def _read_bucketed(
        self, schema: StructType, n_buckets: int, keys: Sequence[str]
    ) -> DataFrame:
        schema_ddl = schema.toNullable().toDDL()
        bucket_columns = ", ".join(map(quoted, keys))
        location = re.sub(r"([\\'{])", r"\\\1", self._qualified.toString())
        with _temporary_catalog_table(self.spark) as temp_table_name:
            self.spark.sql(
                f"""CREATE TABLE {temp_table_name} ({schema_ddl}) USING parquet
                    CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {n_buckets} BUCKETS
                    LOCATION '{location}'"""
            )
            return self.spark.table(temp_table_name)

    def _version(self, version_no: int) -> Folder:
        return self / f"v{version_no:06d}"

    def _version_numbers(self) -> list[int]:
        if not self.exists():
            return []
        names = [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]
        return [
            int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match
        ]


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark tracks bucketing only in a catalog.

    The table is dropped on exit, which does not affect its files or any DataFrame created from it.
    """
    name = f"riskloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder at ``out_dir``, defaulting to a new one in the session's shared folder."""
    if not out_dir:
        out_dir = new_shared_path(spark)
        log.info("No output folder was given; writing to %s", out_dir)
    return Folder(spark, out_dir)
