"""Shared readers that load job inputs from the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payroute.operators.economics import FeeSchedule
from payroute.operators.features import feature_table
from payroute.operators.quality import valid_attempts
from payroute.operators.routing import Router
from payroute.operators.sessions import Sessions, sessionize
from payroute.runtime import run_concurrently
from payroute.settings import Settings
from payroute.sources.model_store import load_model
from payroute.sources.tables import ATTEMPTS, FEES
from payroute.trees.model import SuccessModel


def read_valid_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_attempts(ATTEMPTS.read(spark, data_dir))


def read_sessions(spark: SparkSession, data_dir: str, settings: Settings) -> Sessions:
    return sessionize(ATTEMPTS.read(spark, data_dir), settings)


def read_features(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return feature_table(read_sessions(spark, data_dir, settings), settings)


def read_schedule(spark: SparkSession, data_dir: str) -> FeeSchedule:
    return FeeSchedule.from_table(FEES.read(spark, data_dir))


def read_nodes(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return load_model(spark, settings.model_dir or data_dir)


def read_model(spark: SparkSession, data_dir: str, settings: Settings) -> SuccessModel:
    return SuccessModel.from_nodes(read_nodes(spark, data_dir, settings), settings)


def read_router(spark: SparkSession, data_dir: str, settings: Settings) -> Router:
    model, schedule = run_concurrently(
        spark,
        lambda: read_model(spark, data_dir, settings),
        lambda: read_schedule(spark, data_dir),
    )
    return Router(model, schedule, settings)


def read_features_and_model(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, SuccessModel]:
    return run_concurrently(
        spark,
        lambda: read_features(spark, data_dir, settings),
        lambda: read_model(spark, data_dir, settings),
    )


def read_sessions_and_schedule(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[Sessions, FeeSchedule]:
    return run_concurrently(
        spark,
        lambda: read_sessions(spark, data_dir, settings),
        lambda: read_schedule(spark, data_dir),
    )


def read_sessions_and_router(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[Sessions, Router]:
    return run_concurrently(
        spark,
        lambda: read_sessions(spark, data_dir, settings),
        lambda: read_router(spark, data_dir, settings),
    )
