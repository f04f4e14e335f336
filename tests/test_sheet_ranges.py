"""A CSV file must load the same rows regardless of its byte-range split boundaries. All records are synthetic."""

from __future__ import annotations

import random

import pytest

from payroute.sources import sheet_ranges
from payroute.sources.spreadsheet import write_csv
from payroute.sources.tables import ATTEMPTS, Table
from tests.support import assert_same_rows, configured

NOTES = Table("notes", {"title": "string", "number": "int", "body": "string"})
TEXT_FRAGMENTS = [
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ";",
    "x",
    "é🙂",
    " ",
    "\ufeff",
    "\uffff",
    "\nlike;1;a record\n",
]


def override_split_size(spark, n_bytes: int, lines_per_batch: int = 10_000):
    options = {
        "files.maxPartitionBytes": n_bytes,
        "execution.arrow.maxRecordsPerBatch": lines_per_batch,
    }
    return configured(
        spark, {f"spark.sql.{name}": str(value) for name, value in options.items()}
    )


def field(value: object) -> str:
    if value is None or str(value).isalnum():
        return "" if value is None else str(value)
    return '"' + value.replace('"', '""') + '"'


def notes(n: int) -> list[tuple]:
    rng = random.Random(n)
    texts = [
        None,
        "y" * 300,
        "line\n" * 60,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5))) for _ in range(30)),
    ]
    return [(rng.choice(texts), number, rng.choice(texts)) for number in range(n)]


@pytest.mark.parametrize(
    ("n_bytes", "lines_per_batch", "broadcast"),
    [(23, 2, True), (41, 999, False), (700, 3, True)],
)
def test_quoted_newlines_are_preserved_across_split_boundaries(
    spark, tmp_path, monkeypatch, n_bytes, lines_per_batch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(sheet_ranges, "MAX_BROADCAST_BYTES", 0)
    lf_rows, crlf_rows = notes(150), notes(90)
    lines = ["title;number;body", *(";".join(map(field, row)) for row in lf_rows)]
    (tmp_path / "plain.csv").write_bytes("\n".join(lines).encode())
    lines = [
        '\ufeff"a\nb";body;number;title',
        *(";".join(map(field, (None, *row[::-1]))) for row in crlf_rows),
        "",
    ]
    (tmp_path / "windows.csv").write_bytes("\r\n\r\n".join(lines).encode())

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    with override_split_size(session, n_bytes, lines_per_batch):
        assert_same_rows(NOTES.load_sheets(session, str(tmp_path)), lf_rows + crlf_rows)


def test_single_file_is_parsed_in_parallel_and_matches_source_table(
    spark, dirty_dir, tmp_path
):
    attempts_df = ATTEMPTS.read(spark, dirty_dir)
    write_csv(attempts_df.coalesce(1), f"{tmp_path}/sheet")
    (csv_path,) = tmp_path.glob("sheet/*.csv")
    with override_split_size(spark, csv_path.stat().st_size // 6):
        loaded_df = ATTEMPTS.load(spark, str(csv_path), "csv")
    assert len(loaded_df.inputFiles()) >= 6
    assert_same_rows(loaded_df, attempts_df)
    assert (
        loaded_df.sparkSession is spark
        and spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    )


def test_empty_and_header_only_files_return_no_rows(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert NOTES.load_sheets(spark, str(tmp_path)).collect() == []
    (tmp_path / "headed.csv").write_text("title;number;body\n\n")
    assert NOTES.load_sheets(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            'title;number;body\na;1;"open\nb;2;c\n',
            "a quote is not closed in .*notes.csv",
        ),
        (
            'title;number;body\na;1;"open\n' + "b;2;c\n" * 60 + 'd;3;"open\n',
            "a quote is not closed",
        ),
        (
            'title;number;body\na;1;5" disk\nb;2;3" disk\n',
            "notes.csv after byte 0: a field with a quote",
        ),
        (
            "title;number;body\n" + "b;2;c\n" * 30 + "a;1;b;c\n",
            "notes.csv after byte 192",
        ),
        ("title;body\n", "notes.csv lacks the columns number"),
    ],
    ids=["unclosed", "far apart", "stray", "extra field", "header only"],
)
def test_malformed_file_raises_descriptive_error(
    spark, tmp_path, monkeypatch, content, complaint
):
    # The input files are synthetic and intentionally malformed.
    monkeypatch.setattr(sheet_ranges, "MAX_FIELD_BYTES", 200)
    (tmp_path / "notes.csv").write_text(content)
    with override_split_size(spark, 64), pytest.raises(Exception, match=complaint):
        NOTES.read(spark, str(tmp_path))
