"""Read and write German-locale spreadsheet CSV: a header, semicolon delimiters, decimal commas and doubled quotes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    translate,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    FractionalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from payroute.sources.folders import claim_output_folder, create_folder_writer

CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)

# Roughly a spreadsheet's row limit, and small enough for a single task to read back quickly.
MAX_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV files partitioned by ``partition_by``. Partition columns are omitted from the files."""

    def format_column(field: StructField) -> str:
        name = f"`{field.name}`"
        return (
            f"replace(string({name}), '.', ',') AS {name}"
            if isinstance(field.dataType, FractionalType)
            else name
        )

    claim_output_folder(df.sparkSession, folder)
    writer = create_folder_writer(
        df.selectExpr(*map(format_column, df.schema)), folder, "csv"
    ).partitionBy(*partition_by)
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE).save()


def read_csv_as_strings(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read the output of ``write_csv`` as string columns. An empty field is null; a quoted empty field is ''."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    # Spark reads any text equal to nullValue as null. A sentinel that cannot occur keeps '' distinct from null.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
    }
    return spark.read.schema(schema).options(**options).csv(folder).select(*columns)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files and cast their columns to ``schema``."""
    return read_csv_as_strings(spark, folder, schema.names).select(
        *map(typed_cell, schema)
    )


def typed_cell(field: StructField) -> Column:
    """Cast the string column named by ``field`` to its type. A value that would be lost or rounded fails the job."""
    raw_value = col(f"`{field.name}`")
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return raw_value
    value = (
        translate(raw_value, ",", ".")
        if isinstance(data_type, FractionalType)
        else raw_value
    ).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        value = when(
            raw_value.rlike(rf"\A-?[0-9]+(,[0-9]{{0,{data_type.scale}}}0*)?\z"), value
        )
    elif isinstance(data_type, TimestampNTZType):
        value = when(raw_value.rlike(TIMESTAMP_PATTERN), value)
    cast_error = raise_error(
        concat(
            lit(f"{field.name} must be {data_type.simpleString()}, but is: "), raw_value
        )
    )
    return when(raw_value.isNotNull(), coalesce(value, cast_error)).alias(field.name)
