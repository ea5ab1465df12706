"""Input table readers. Each table is a ``<name>.parquet`` file or folder in the data folder."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from riskloom.sources.folders import Folder
from riskloom.sources.schemas import AMOUNT_COLUMNS, SCHEMAS
from riskloom.validation import require_columns, require_numeric


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read an input table and apply its declared schema with ``conform_to_schema``."""
    return conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, name)), SCHEMAS[name], optional
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an external CSV with a header row, inferring types unless ``schema`` is given."""
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=True)
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema; new files add new rows."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = get_table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so match the single file with a glob.
        parent, _, file_name = path.rpartition("/")
        path = f"{parent}/{{{file_name}}}"
    return reader.parquet(path)


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select exactly the columns of ``schema``, casting to its types where that is lossless.

    Names may differ in case or use spaces for underscores, as spreadsheet headers do. A missing
    column is an error unless it is ``optional``, because filling it with nulls would silently
    change every score. Amount columns of a fractional type are cast to double. A non-integer ID,
    code or label fails the job that reads it.
    """
    if df.schema == schema:
        return df
    df = df.toDF(*[name.strip().lower().replace(" ", "_") for name in df.columns])
    missing_optional = set(optional) - set(df.columns)
    df = df.withColumns(
        {name: F.lit(None).cast(schema[name].dataType) for name in missing_optional}
    )
    require_columns(df, schema.names)
    require_numeric(df, [f.name for f in schema if isinstance(f.dataType, NumericType)])
    return df.select(
        [
            _cast_to_declared_type(field, df.schema[field.name].dataType)
            for field in schema
        ]
    )


def _cast_to_declared_type(field: StructField, source_type: DataType) -> Column | str:
    if source_type == field.dataType:
        return field.name
    value = F.col(field.name)
    target_type = field.dataType
    if isinstance(source_type, FractionalType):
        # Tools without nullable integers store them as floats, with NaN for missing values.
        value = F.when(~F.isnan(value), value)
        if field.name in AMOUNT_COLUMNS:
            target_type = DoubleType()
        elif isinstance(target_type, IntegralType):
            error_message = F.concat(
                F.lit(f"{field.name} must be a whole number: "), value
            )
            value = F.when(value % 1 != 0, F.raise_error(error_message)).otherwise(
                value
            )
    return value.cast(target_type).alias(field.name)
