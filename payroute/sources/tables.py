"""Input table schemas, and the batch and streaming readers that enforce them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payroute.sources.folders import exists
from payroute.sources.sheet_ranges import read_csv_files

# Maps header names in the shop's spreadsheet export to canonical column names.
EXPORT_COLUMN_ALIASES = {
    "": "tx_id",
    "Unnamed: 0": "tx_id",
    "PSP": "psp",
    "3D_secured": "secured_3d",
}

# By default Spark ignores files modified more than a week before the newest one, which would skip backfills.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its columns and SQL types, and the folder name of its spreadsheet export."""

    name: str
    types: dict[str, str]
    export_name: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` and cast them to their types. Raise if a column is missing."""
        casts = (
            f"CAST({column} AS {sql_type}) AS {column}"
            for column, sql_type in self.types.items()
        )
        return self._with_own_names(df).selectExpr(*casts)

    def load(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read spreadsheet CSV or a self-describing format such as Parquet or ORC.

        The file schema is validated rather than overridden, because Spark silently fills a declared
        column with nulls if it is missing from the files.
        """
        if file_format == "csv":
            return self.load_sheets(spark, path)
        return self.conform(spark.read.format(file_format).load(path))

    def load_sheets(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read CSV files and folders as one table, resolving columns by each file's header and ignoring extra ones."""
        return read_csv_files(
            spark, paths, StructType.fromDDL(self.ddl), EXPORT_COLUMN_ALIASES
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<name>.parquet`` in ``data_dir``, falling back to ``<name>.csv``, then the export (file or folder)."""
        if not exists(spark, f"{data_dir}/{self.file_name}"):
            for name in filter(None, [f"{self.name}.csv", self.export_name]):
                if exists(spark, f"{data_dir}/{name}"):
                    return self.load_sheets(spark, f"{data_dir}/{name}")
        return self.load(spark, f"{data_dir}/{self.file_name}")

    def stream(
        self,
        spark: SparkSession,
        input_dir: str,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Stream this table's Parquet files as they arrive in ``input_dir``, regardless of file age."""
        reader = spark.readStream.schema(self.ddl).options(
            recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(input_dir)

    def _with_own_names(self, df: DataFrame) -> DataFrame:
        names = df.columns
        for alias, name in EXPORT_COLUMN_ALIASES.items():
            if alias in names and name not in names:
                names[names.index(alias)] = name
        missing = [column for column in self.types if column not in names]
        if missing:
            raise ValueError(f"{self.name} lacks the columns {', '.join(missing)}")
        return df if names == df.columns else df.toDF(*names)


ATTEMPTS = Table(
    "payment_attempts",
    {
        "tx_id": "bigint",
        "tmsp": "timestamp_ntz",
        "country": "string",
        "amount": "decimal(12,2)",
        "success": "int",
        "psp": "string",
        "secured_3d": "int",
        "card": "string",
    },
    export_name="attempts_csv",
)

# Payment details and outcome: every attempt column except the id.
PAYMENT_COLUMNS = ATTEMPTS.columns[1:]

UPDATES = Table(
    "attempt_updates",
    {"update_id": "bigint", "received_at": "timestamp_ntz", **ATTEMPTS.types},
)

EXPORT_LINES = Table("attempt_lines", {"file_name": "string", "line": "string"})

REQUESTS = Table(
    "checkout_requests",
    {
        "request_id": "bigint",
        "tmsp": "string",
        "country": "string",
        "amount": "decimal(12,2)",
        "secured_3d": "int",
        "card": "string",
    },
)

TRIALS = Table(
    "tuning_trials",
    {
        "trial_id": "bigint",
        "run_id": "bigint",
        "psp": "string",
        "max_depth": "int",
        "min_samples_leaf": "int",
        "min_samples_split": "int",
        "class_weight": "string",
        "fold_aucs": "array<double>",
        "train_auc": "double",
        "n_leaves": "int",
        "depth": "int",
    },
)

FEES = Table(
    "provider_fees",
    {
        "psp": "string",
        "psp_order": "int",
        "fee_success": "double",
        "fee_failure": "double",
    },
)

MODEL_NODES = Table(
    "model_nodes",
    {
        "psp": "string",
        "fold": "int",
        "node_no": "int",
        "feature": "string",
        "threshold": "double",
        "n_rows": "bigint",
        "n_success": "bigint",
        "score": "double",
        "prob": "double",
    },
)
