"""Tests for readers, writers and the CLI."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from payroute import DEFAULTS, Settings, TreeLimits, cli
from payroute.plans.features import build_feature_table
from payroute.plans.ingestion import (
    export_attempts_csv,
    ingest_attempt_files,
    validate_attempts,
)
from payroute.plans.profiling import profile_attempt_log
from payroute.plans.success_rates import success_rate_report
from payroute.plans.tuning_archive import export_tuning_results
from payroute.runtime import collect_at_most, get_shared_folder, create_small_dataframe
from payroute.sources.outputs import OutputFolder
from payroute.sources.spreadsheet import read_csv, write_csv
from payroute.sources.tables import ATTEMPTS
from tests import made_up
from tests.support import assert_same_rows, rows_of

SHOP_SHEET = ";tmsp;country;amount;success;PSP;3D_secured;card\n1;2024-02-05 10:00:00;Germany;100;0;UK_Card;0;Visa\n"


def read_sheet_lines(csv_dir) -> list[str]:
    return [
        line
        for file in sorted(csv_dir.glob("*.csv"))
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def test_conform_accepts_export_headers_and_integer_amounts(spark):
    export_df = spark.sql(
        """SELECT 7 AS `Unnamed: 0`, TIMESTAMP_NTZ '2024-02-05 10:00:00' AS tmsp, 'Germany' AS country, 100L AS amount,
        0L AS success, 'UK_Card' AS PSP, 0L AS `3D_secured`, 'Visa' AS card, 'ignored' AS note"""
    )
    assert dict(ATTEMPTS.conform(export_df).dtypes) == ATTEMPTS.types
    assert_same_rows(ATTEMPTS.conform(export_df), [made_up.attempt(7, "10:00:00")])


def test_missing_column_fails_job(spark, dirty_dir, tmp_path):
    ATTEMPTS.read(spark, dirty_dir).drop("card").write.parquet(
        f"{tmp_path}/{ATTEMPTS.file_name}"
    )
    with pytest.raises(ValueError, match="payment_attempts lacks the columns card"):
        profile_attempt_log(spark, str(tmp_path))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        *made_up.DIRTY_STRINGS,
        '"',
        '""',
        "#",
        "\\",
        "\t",
        "\n",
        "\r",
        "1.5",
        "x" * 5000,
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, 1e22]
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 7)
    rows = [
        (text, number, Decimal("-0.05"), timestamp, text)
        for text in texts
        for number in numbers
    ]
    df = create_small_dataframe(
        spark,
        [*rows, (None,) * 5],
        "a string, b double, c decimal(12,2), d timestamp_ntz, e string",
    )
    write_csv(df, f"{tmp_path}/sheet")
    assert_same_rows(read_csv(spark, f"{tmp_path}/sheet", df.schema), df, tolerance=0)


def test_export_uses_expected_csv_dialect_and_rerun_overwrites_only_its_own_directory(
    spark, dirty_dir, tmp_path
):
    export_attempts_csv(spark, dirty_dir, f"{tmp_path}/out")
    (tmp_path / "out/notes.txt").write_text("mine")
    log = [made_up.attempt(7, "10:00:00", amount="-12.5", country="", card=None)]
    export_attempts_csv(
        spark, made_up.write_tables(tmp_path, payment_attempts=log), f"{tmp_path}/out"
    )
    assert read_sheet_lines(tmp_path / "out/attempts_csv") == [
        "tx_id;tmsp;country;amount;success;psp;secured_3d;card",
        '7;2024-02-05 10:00:00.000000;"";-12,50;0;UK_Card;0;',
    ]
    assert (tmp_path / "out/notes.txt").read_text() == "mine"


def test_jobs_return_same_results_for_csv_export_and_source_table(
    spark, dirty_dir, tmp_path
):
    export_attempts_csv(spark, dirty_dir, str(tmp_path))
    assert_same_rows(
        ATTEMPTS.read(spark, str(tmp_path)), ATTEMPTS.read(spark, dirty_dir)
    )
    for job in (build_feature_table, profile_attempt_log):
        assert_same_rows(job(spark, str(tmp_path)), job(spark, dirty_dir))


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    csv_files = {
        "shop [1].csv": SHOP_SHEET,
        "later/windows.csv": "\ufeffcard;note;Unnamed: 0;tmsp;amount;success;PSP;3D_secured;country\r\n"
        '"a;""b""\r\nc";x;2;2024-02-05 10:00:00.5;-0,5;7;;0;""\r\n',
        "indexed.csv": ";tx_id;tmsp;country;amount;success;psp;secured_3d;card\n0;3;;;;;;; Visa",
        "empty.csv": "",
    }
    for name, content in csv_files.items():
        (tmp_path / "payment_attempts.csv" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        (tmp_path / "payment_attempts.csv" / name).write_bytes(content.encode())
    first_row = made_up.attempt(1, "10:00:00")
    second_row = made_up.attempt(
        2, "10:00:00.5", None, 7, amount="-0.5", country="", card='a;"b"\r\nc'
    )
    assert_same_rows(
        ATTEMPTS.read(spark, str(tmp_path)),
        [first_row, second_row, (3, *[None] * 6, " Visa")],
    )
    assert (
        ATTEMPTS.load(
            spark, f"{tmp_path}/payment_attempts.csv/indexed.csv", "csv"
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (";card", ";kind", "lacks the columns card"),
        ("100", "1,234", r"amount must be decimal\(12,2\), but is: 1,234"),
        ("100", "1.000", "amount must be"),
        ("02-05", "02-30", "tmsp must be"),
        (";0;UK", ";yes;UK", "success must be int"),
        (";Visa", "", "MALFORMED"),
    ],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, old, new, complaint):
    # Intentionally corrupt an otherwise valid single-record file.
    (tmp_path / "payment_attempts.csv").write_text(SHOP_SHEET.replace(old, new))
    with pytest.raises(Exception, match=complaint):
        ATTEMPTS.read(spark, str(tmp_path)).collect()


def test_refuses_to_overwrite_data_not_written_by_payroute(spark, tmp_path):
    log = [made_up.attempt(7, "10:00:00")]
    data_dir = made_up.write_tables(
        tmp_path, payment_attempts=log, attempt_lines=made_up.export_lines()
    )
    with pytest.raises(
        FileExistsError, match="payment_attempts.parquet was not written by payroute"
    ):
        ingest_attempt_files(spark, data_dir, out_dir=data_dir)
    assert_same_rows(ATTEMPTS.read(spark, data_dir), log)


def test_rerun_retains_previous_output_even_on_failure(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.table("ids", spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        output.table(
            "ids",
            spark.range(1).selectExpr("bigint(raise_error('made to fail')) AS id"),
        )
    assert_same_rows(output.table("ids", spark.range(7, 8)), [(7,)])
    (success_marker,) = tmp_path.glob("_superseded/ids-*/_SUCCESS")
    assert_same_rows(spark.read.parquet(str(success_marker.parent)), [(0,), (1,), (2,)])


def test_ingesting_export_files_matches_ingesting_raw_lines_table(
    spark, dirty_dir, tmp_path
):
    (tmp_path / "exports").mkdir()
    for name, line in made_up.export_lines():
        with (tmp_path / "exports" / name).open("a", encoding="utf-8") as file:
            print(line or "", file=file)
    expected = rows_of(ingest_attempt_files(spark, dirty_dir, f"{tmp_path}/out"))
    assert (
        rows_of(
            ingest_attempt_files(spark, "", f"{tmp_path}/out", f"{tmp_path}/exports")
        )
        == expected
    )
    assert_same_rows(
        ATTEMPTS.read(spark, f"{tmp_path}/out"),
        [row[2:-1] for row in expected if row[1] == "ok"],
    )


def test_clean_and_quarantined_rows_reconcile_with_input(spark, dirty_dir, tmp_path):
    validate_attempts(spark, dirty_dir, f"{tmp_path}/checked")
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/checked/{name}")
        for name in ("clean", "quarantine")
    )
    assert_same_rows(
        clean_df.union(quarantine_df.drop("bad_columns")),
        ATTEMPTS.read(spark, dirty_dir),
    )
    assert (
        quarantine_df.count() > 0
        and quarantine_df.where("bad_columns = ''").count() == 0
    )

    features_df = build_feature_table(spark, dirty_dir, f"{tmp_path}/built")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/built/quarantine"), quarantine_df)
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/built/features_csv", features_df.schema),
        features_df,
    )


def test_reports_are_written_to_sibling_directories(spark, dirty_dir, tmp_path):
    profile_attempt_log(spark, dirty_dir, f"{tmp_path}/profile")
    report_names = {
        marker.parent.name for marker in tmp_path.glob("profile/*/_SUCCESS")
    }
    assert report_names == {
        "overview",
        "missing_values",
        "value_frequencies",
        "amount_summary",
        "amount_quantiles",
    }

    row = (
        success_rate_report(spark, dirty_dir, f"{tmp_path}/rates")
        .where("level = 'UK_Card'")
        .first()
    )
    expected_line = (
        f"psp;UK_Card;{row.n};{row.n_success};{row.rate:.4f};{row.rate_rank}".replace(
            ".", ","
        )
    )
    assert expected_line in read_sheet_lines(tmp_path / "rates/rates_csv")
    assert (
        read_sheet_lines(tmp_path / "rates/interactions_csv")[0]
        == "psp;dimension;level;n;n_success;rate"
    )


def test_tuning_results_are_partitioned_by_provider_and_sorted(
    spark, dirty_dir, tmp_path
):
    result_df = export_tuning_results(spark, dirty_dir, str(tmp_path))
    header, *lines = read_sheet_lines(tmp_path / "by_provider_csv/psp=UK_Card")
    assert header.startswith("trial_id;run_id;place;")
    run_ranks = [
        tuple(map(int, line.split(";")[1:3])) for line in lines if line != header
    ]
    assert run_ranks == [
        (run_id, rank) for run_id in (1, 2, 3) for rank in range(1, 61)
    ]
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/combined_csv", result_df.schema),
        result_df,
        tolerance=0,
    )


def test_outputs_default_to_checkpoint_dir(spark):
    assert OutputFolder.for_job(spark, "job", None).root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "it")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "it")


def test_settings_are_parsed_from_json_and_validated():
    parsed = Settings.from_mapping(
        json.loads('{"max_depths": [2], "provider_limits": {"Goldcard": [1, 2, 3]}}')
    )
    assert parsed == replace(
        DEFAULTS, max_depths=(2,), provider_limits=(("Goldcard", TreeLimits(1, 2, 3)),)
    )
    assert len(DEFAULTS.features) == 22 and DEFAULTS.grid[:2] == [
        (3, 20, 50),
        (3, 20, 100),
    ]
    with pytest.raises(
        ValueError, match="n_folds must be at least 2; calibration must be one of"
    ):
        Settings(n_folds=1, calibration="none")


def test_cli_runs_batch_and_streaming_jobs(spark, dirty_dir, tmp_path, capsys):
    def run_cli(*args: str) -> None:
        cli.run(
            spark,
            cli.build_parser().parse_args(
                [*args, "--data", dirty_dir, "--out", f"{tmp_path}/out"]
            ),
        )

    (tmp_path / "settings.json").write_text('{"min_training_rows": 1000000}')
    run_cli("provider_segments", "--settings", f"{tmp_path}/settings.json")
    assert "Goldcard" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/provider_segments_result").select(
            "trainable"
        ),
        [(False,)] * 4,
    )

    made_up.write_parquet(
        tmp_path / "inbox/first.parquet", ATTEMPTS, [made_up.attempt(1, "10:00:00")]
    )
    run_cli("stream_provider_health", "--inbox", f"{tmp_path}/inbox")
    assert (
        spark.read.parquet(f"{tmp_path}/out/hourly/0000000001-full").first().total_fee
        == 1.0
    )
