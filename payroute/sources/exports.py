"""Read and parse raw text exports of payment attempts, with eight unquoted, semicolon-delimited fields per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payroute.sources.tables import ATTEMPTS

HEADER_PREFIX = ";tmsp;"

# Validation patterns for non-empty fields; text fields are unrestricted. Year 0000 is not a valid calendar year.
FIELD_PATTERNS = {
    "tx_id": "[0-9]{1,18}",
    "tmsp": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "amount": "-?[0-9]{1,10}(,[0-9]{1,2})?",
    "success": "[01]",
    "secured_3d": "[01]",
}


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder``, returning one row per line with its source file name."""
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    # Spark reports URI-encoded file names in which a plus sign is literal, so escape it before decoding.
    return lines.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line",
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns, skipping blank lines and headers.

    ``status`` is 'ok', 'field_count' or the name of the first malformed field. Invalid lines are
    preserved in ``raw_line`` and have null typed columns. All fields except ``tx_id`` may be empty.
    """
    raw_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(ATTEMPTS.columns)
    }

    def build_parse_expr(name: str) -> str:
        if name not in FIELD_PATTERNS:
            return f"nullif({raw_exprs[name]}, '') AS {name}"
        cast_expr = (
            f"try_cast(replace({raw_exprs[name]}, ',', '.') AS {ATTEMPTS.types[name]})"
        )
        return rf"IF({raw_exprs[name]} RLIKE r'\A{FIELD_PATTERNS[name]}\z', {cast_expr}, NULL) AS {name}"

    malformed_cases = " ".join(
        f"WHEN {name} IS NULL AND {raw_exprs[name]} != '' THEN '{name}'"
        for name in FIELD_PATTERNS
    )
    status_expr = f"""CASE
        WHEN size(fields) != {len(raw_exprs)} THEN 'field_count'
        WHEN tx_id IS NULL THEN 'tx_id'
        {malformed_cases}
        ELSE 'ok' END"""
    return (
        lines.where(f"trim(line) != '' AND NOT startswith(line, '{HEADER_PREFIX}')")
        .selectExpr("file_name", "line", "split(line, ';') AS fields")
        .selectExpr("*", *map(build_parse_expr, ATTEMPTS.columns))
        # Emit the status from a generator to block predicate pushdown, which would repeat the parsing.
        .selectExpr("*", f"explode(array({status_expr})) AS status")
        .selectExpr(
            "file_name",
            "status",
            *(
                f"IF(status = 'ok', {name}, NULL) AS {name}"
                for name in ATTEMPTS.columns
            ),
            "IF(status = 'ok', NULL, line) AS raw_line",
        )
    )
