"""Save and load model folders, which hold the node table of all trees and, for a tuned model, its hyperparameters."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from payroute.runtime import staged
from payroute.sources.folders import list_folder, has_success_marker
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import MODEL_NODES


def save_model(
    folder: OutputFolder, nodes_df: DataFrame, parameters_df: DataFrame | None = None
) -> DataFrame:
    """Save a model, verify that every value round-trips unchanged, and return the loaded nodes."""
    if parameters_df is not None:
        folder.table("parameters", parameters_df)
    # Stage the nodes first, as they may be read from the folder that is about to be overwritten.
    staged_df = staged(MODEL_NODES.conform(nodes_df))
    folder.table(MODEL_NODES.file_name, staged_df)
    loaded_df = load_model(folder.spark, folder.root)
    combined_df = staged_df.selectExpr("*", "1 AS side").union(
        loaded_df.selectExpr("*", "-1 AS side")
    )
    unmatched_df = (
        combined_df.groupBy(*MODEL_NODES.columns)
        .agg(expr("sum(side) AS surplus"))
        .where("surplus != 0")
    )
    if not unmatched_df.isEmpty():
        raise RuntimeError(
            f"the model in {folder.root} differs from the one that was to be saved"
        )
    return loaded_df


def publish_model(folder: OutputFolder, nodes_df: DataFrame) -> DataFrame:
    """Save a model as the next version in ``folder``. Readers see the previous version until the write completes."""
    next_version = max(_list_versions(folder.spark, folder.root), default=0) + 1
    return save_model(folder.subfolder(f"version-{next_version}"), nodes_df)


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load the node table from a model folder (its latest complete version, if any) or a folder of input tables."""
    version_paths = (
        f"{folder}/version-{version}"
        for version in sorted(_list_versions(spark, folder), reverse=True)
    )
    complete_paths = (
        path
        for path in version_paths
        if has_success_marker(spark, f"{path}/{MODEL_NODES.file_name}")
    )
    return MODEL_NODES.read(spark, next(complete_paths, folder))


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    matches = (
        re.fullmatch(r"version-(\d+)", name) for name in list_folder(spark, folder)
    )
    return [int(match[1]) for match in matches if match]
