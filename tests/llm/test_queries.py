"""Test the corpus jobs against their reference SQL definitions, and the pipeline end to end."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import partial

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from payroute.llm import definitions, queries
from payroute.llm.__main__ import main
from payroute.llm.language_id import fit_language_identifier
from payroute.llm.simhash import simhash_groups
from payroute.llm.tables import DOCUMENTS
from payroute.llm.tokenizing import ids_to_bytes
from payroute.runtime import run_concurrently, create_small_dataframe, staged
from tests.llm import corpus
from tests.support import assert_same_rows, configured, rows_of, sample_dir

SQL_DEFINITIONS = {
    queries.remove_repeated_passages: definitions.REPEATED_PASSAGES_SQL,
    queries.group_similar_embeddings: definitions.SIMILAR_EMBEDDINGS_SQL,
    queries.score_documents: definitions.UNIGRAM_SCORES_SQL,
    queries.filter_by_quality: definitions.QUALITY_SIGNALS_SQL,
    queries.archive_pages: definitions.ARCHIVED_RECORDS_SQL,
    queries.audit_source_divergence: definitions.SOURCE_DIVERGENCE_SQL,
}


@pytest.mark.parametrize("job", SQL_DEFINITIONS)
def test_job_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, corpus_dir, empty_corpus_dir, job
):
    def assert_matches_sql(data_dir: str) -> None:
        ids = corpus.run_sql("SELECT doc_id FROM documents", data_dir)["doc_id"]
        held_out = pa.array(
            [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids.to_pylist()],
            pa.bool_(),
        )
        expected = corpus.run_sql(
            SQL_DEFINITIONS[job],
            data_dir,
            holdout=pa.table({"doc_id": ids, "held_out": held_out}),
        )
        actual = job(spark, data_dir).toArrow()
        assert actual.column_names[: expected.num_columns] == expected.column_names
        assert_same_rows(actual.select(expected.column_names), expected)

    run_concurrently(
        spark,
        *(
            partial(assert_matches_sql, data_dir)
            for data_dir in (sample_dir(), corpus_dir, empty_corpus_dir)
        ),
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    jobs = [
        queries.identify_languages,
        queries.group_near_duplicates,
        queries.mix_sources,
        queries.pack_sequences,
    ]
    jobs += [queries.pseudonymize_documents, corpus_pipeline.run]
    assert (
        run_concurrently(
            spark,
            *(lambda job=job: job(spark, empty_corpus_dir).collect() for job in jobs),
        )
        == ([],) * 6
    )


def test_each_stage_processes_previous_stage_output(spark):
    pii_row = (
        7,
        corpus.DOCS[0][1][::-1]
        + " "
        + corpus.DOCS[-9][1][:5000]
        + " 4111 1111 1111 1111",
        "en",
        "news",
        1,
    )
    rows = [*corpus.DOCS, pii_row, pii_row, (None, *pii_row[1:])]
    docs = corpus.with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS.ddl),
        "ambiguous",
        "pseudonyms",
        "key",
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, ""))
        assert (
            dict(docs.dtypes) == DOCUMENTS.types and docs.columns == DOCUMENTS.columns
        )
        stage_outputs.append(rows_of(docs))
    lang_filtered, deduplicated, pseudonymized, mixed = stage_outputs

    assert {row[0] for row in rows if len(corpus.split_words(row[1])) >= 20} <= {
        row[0] for row in lang_filtered
    }
    assert all(
        text and any(map(str.isalpha, text)) and lang
        for _, text, lang, *_ in lang_filtered
    )

    groups = simhash_groups(
        create_small_dataframe(spark, lang_filtered, DOCUMENTS.ddl)
    ).collect()
    assert sorted(row[0] for row in deduplicated) == sorted(
        {row.component_id for row in groups}
    )
    assert set(deduplicated) < set(lang_filtered)

    ((doc_id, text, *_, n_chars),) = set(pseudonymized) - set(deduplicated)
    assert (doc_id, n_chars, len(pseudonymized)) == (
        7,
        len(text),
        len(deduplicated),
    ) and "4111 1111" not in text

    def compute_web_fraction(stage_rows: list[tuple]) -> float:
        word_counts = [
            (source, len(corpus.split_words(text)))
            for _, text, _, source, _ in stage_rows
        ]
        return sum(n_words for source, n_words in word_counts if source == "web") / sum(
            n_words for _, n_words in word_counts
        )

    assert (
        set(mixed) < set(pseudonymized)
        and compute_web_fraction(mixed) < compute_web_fraction(pseudonymized) - 0.05
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row[0] for row in mixed
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )


@pytest.fixture
def secret(spark):
    spark.conf.set(queries.SECRET_SETTING, "made up for the tests")
    yield
    spark.conf.unset(queries.SECRET_SETTING)


def test_both_cli_entry_points_require_secret(spark, corpus_dir, tmp_path):
    cli_args = ["--data", corpus_dir, "--out", str(tmp_path)]
    for command in (
        partial(corpus_pipeline.main, cli_args),
        partial(main, ["pseudonymize_documents", *cli_args]),
    ):
        with pytest.raises(SystemExit, match=queries.SECRET_SETTING):
            command()
    assert not list(tmp_path.iterdir())


def test_sequences_preserve_stored_order_regardless_of_file_size(spark, tmp_path):
    # Later files are larger, so Spark reads them first.
    text_expr = "repeat('word ', int(id)) AS text"
    docs = spark.range(0, 600, 1, 12).selectExpr(
        "1000 - id AS doc_id", text_expr, "'en' lang", "'web' source", "0L n_chars"
    )
    docs.write.parquet(f"{tmp_path}/mixed")
    stored_df = spark.read.parquet(f"{tmp_path}/mixed")
    # Adjacent files combined into one partition would share a packing pool.
    with configured(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        pieces = (
            corpus_pipeline.pack_for_training(spark, stored_df, "")
            .drop("ids")
            .toPandas()
            .sort_values("sequence_id")
        )
    assert (
        pieces.row_id == 1000 - pieces.doc_id
    ).all() and pieces.row_id.nunique() == 600
    assert (pieces.row_id // 50).is_monotonic_increasing and pieces.groupby(
        "sequence_id"
    ).length.sum().max() == 2048

    packed_subset_df = corpus_pipeline.pack_for_training(
        spark, stored_df.where("doc_id % 2 = 0"), ""
    )
    assert packed_subset_df.select("sequence_id").distinct().count() < 60


def test_unlabelled_corpus_passes_through_or_uses_fitted_identifier(spark, caplog):
    labelled_df = create_small_dataframe(spark, corpus.DOCS, DOCUMENTS.ddl)
    unlabelled_df = create_small_dataframe(
        spark, [(*row[:2], None, *row[3:]) for row in corpus.DOCS[:30]], DOCUMENTS.ddl
    )
    assert_same_rows(
        corpus_pipeline.keep_clear_languages(spark, unlabelled_df, ""), unlabelled_df
    )
    assert "no document names its language" in caplog.text
    identified_df = corpus_pipeline.keep_clear_languages(
        spark, unlabelled_df, "", fit_language_identifier(labelled_df)
    )
    assert set(rows_of(identified_df)) >= {row for row in corpus.DOCS[:30] if row[2]}


def test_interrupted_pipeline_resumes_and_preserves_tokens(
    spark, corpus_dir, tmp_path, monkeypatch, secret
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    cli_args = ["--data", corpus_dir, "--out", str(tmp_path)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("mixing", interrupt)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(cli_args)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in stages[:3]), *stages[3:]],
    )
    corpus_pipeline.main(cli_args)

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = [
        (
            row.doc_id,
            ids_to_bytes(
                [
                    *tokenizer.encode(row.text, add_special_tokens=False).ids,
                    queries.END_ID,
                ]
            ),
        )
        for row in spark.read.parquet(f"{tmp_path}/mixing").collect()
    ]
    packed_ids = defaultdict(bytes)
    for piece in spark.read.parquet(f"{tmp_path}/packing").orderBy("start").collect():
        packed_ids[piece.doc_id, piece.row_id] += piece.ids
    assert expected and sorted(
        (doc_id, ids) for (doc_id, _), ids in packed_ids.items()
    ) == sorted(expected)

    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run_resumable(spark, sample_dir(), str(tmp_path))
    with monkeypatch.context() as tokenizer_patch, pytest.raises(
        ValueError, match="other inputs"
    ):
        tokenizer_patch.setattr(
            corpus_pipeline, "TOKENIZER_FILE", queries.PIECE_MODEL_FILE
        )
        corpus_pipeline.main(cli_args)
    monkeypatch.setattr(
        corpus_pipeline, "pseudonym_secret", lambda _: "made up for this test"
    )
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.main(cli_args)


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    docs = corpus.with_conflicting_columns(
        create_small_dataframe(spark, [*rows, rows[4], (None,) * 5], DOCUMENTS.ddl),
        "ids",
        "node",
    )
    counts = run_concurrently(
        spark,
        *(
            lambda s=s: len(s(spark, docs, "").collect())
            for _, s in corpus_pipeline.STAGES
        ),
    )
    assert (
        counts == (5, 6, 10, 10, 10)
        and spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None
    )


def test_cli_writes_archives_and_index(spark, corpus_dir, tmp_path):
    main(["archive_pages", "--data", corpus_dir, "--out", str(tmp_path)])
    assert spark.read.parquet(
        f"{tmp_path}/archive_pages_result"
    ).count() == 120 and list(tmp_path.glob("*/*.warc.gz"))
