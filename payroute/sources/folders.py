"""Write tables to folders and detect incomplete writes on any file system supported by Spark."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from payroute.runtime import resolve_hadoop_path

SUCCESS_MARKER = "_SUCCESS"
SUPERSEDED_FOLDER = "_superseded"


def create_folder_writer(
    df: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrameWriter:
    """Return a writer whose ``save()`` writes to ``folder`` and adds a success marker on completion.

    Existing output, complete or partial, is never deleted. It is moved to the sibling ``_superseded``
    folder under its original name with a timestamp suffix.
    """
    file_system, path = resolve_hadoop_path(df.sparkSession, folder)
    if file_system.exists(path):
        name = (
            f"{path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        _, archive_path = resolve_hadoop_path(
            df.sparkSession,
            f"{_get_parent_path(file_system, path)}/{SUPERSEDED_FOLDER}/{name}",
        )
        if not (
            file_system.mkdirs(archive_path.getParent())
            and file_system.rename(path, archive_path)
        ):
            raise OSError(
                f"the earlier output in {folder} could not be moved to {archive_path.toString()}"
            )
    options = {
        "path": folder,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.format(file_format).options(**options)


def claim_output_folder(spark: SparkSession, folder: str) -> None:
    """Create an ownership marker next to ``folder``. Raise ``FileExistsError`` if the folder exists without one.

    This lets a rerun replace its own output while preventing a wrong path from displacing unrelated data.
    """
    file_system, path = resolve_hadoop_path(spark, folder)
    _, marker = resolve_hadoop_path(
        spark, f"{_get_parent_path(file_system, path)}/.{path.getName()}.payroute"
    )
    if not file_system.exists(marker):
        if file_system.exists(path):
            raise FileExistsError(
                f"{folder} was not written by payroute and will not be replaced"
            )
        file_system.createNewFile(marker)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return file_system.exists(marker)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def write_text_file(spark: SparkSession, file: str, text: str) -> None:
    file_system, path = resolve_hadoop_path(spark, file)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, file: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, file)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def get_size_in_bytes(spark: SparkSession, folder: str) -> int:
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def _get_parent_path(file_system, path) -> str:
    return file_system.makeQualified(path).getParent().toString()
