from __future__ import annotations

import random
import zlib
from dataclasses import replace
from functools import reduce
from itertools import combinations

import numpy as np
import pytest

from payroute.llm import language_id
from payroute.llm.language_id import fit_language_identifier, make_codewords
from payroute.llm.queries import identify_languages
from payroute.llm.tables import DOCUMENTS
from payroute.runtime import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import SYLLABLES, random_text, create_texts_df
from tests.support import sample_dir


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(
        create_small_dataframe(spark, corpus.DOCS, DOCUMENTS.ddl), max_examples=120
    )


def predict_languages(spark, identifier, texts: list) -> list:
    return (
        identifier.predict(create_texts_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def test_classifies_held_out_sample_documents_accurately(spark):
    data_dir = sample_dir("sf0.01")
    predictions = (
        identify_languages(spark, data_dir)
        .join(DOCUMENTS.read(spark, data_dir), "doc_id")
        .toPandas()
    )
    assert (
        predictions.held_out
        == [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id]
    ).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.99
    assert (
        predictions.score.between(0, 1).all()
        and not predictions.ambiguous[predictions.n_chars > 100].any()
    )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (3, 2), (4, 4), (7, 32), (8, 12), (150, 20)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    codewords = make_codewords(n_languages, seed=1)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance
    assert (codewords.min(axis=0) == -1).all() and (codewords.max(axis=0) == 1).all()


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits(identifier):
    for lang_index, codeword in enumerate(identifier.codewords):
        assert (
            identifier.decode(codeword * (1 - 2 * np.eye(7)))[0] == lang_index
        ).all()

    first, second = identifier.codewords[:2]
    flipped_bits = np.flatnonzero(first != second)[:3]
    outputs = np.where(np.isin(range(7), flipped_bits), second, first)[None]
    reliability = identifier.reliability.copy()
    reliability[0] = np.where(np.isin(range(7), flipped_bits), 0, 0.25)
    assert (
        identifier.decode(outputs)[0],
        replace(identifier, reliability=reliability).decode(outputs)[0],
    ) == (1, 0)


def test_predicts_from_full_text_and_flags_mixed_languages_as_ambiguous(
    spark, identifier
):
    rng = random.Random(2)
    mostly_german = (
        f"{random_text(rng, 3000)} {random_text(rng, 60_000, SYLLABLES['de'])}"
    )
    mixed = f"{random_text(rng, 500, SYLLABLES['fr'])[:1500]} {random_text(rng, 500, SYLLABLES['ru'])[:1500]}"
    german_pred, mixed_pred, unseen_pred = predict_languages(
        spark, identifier, [mostly_german, mixed, "这是一段没有学过的文字" * 20]
    )
    assert (
        german_pred.lang_pred,
        german_pred.ambiguous,
        mixed_pred.ambiguous,
        unseen_pred.ambiguous,
    ) == ("de", False, True, True)
    assert german_pred.score > 0.9 > mixed_pred.score and mixed_pred.lang_pred in (
        "fr",
        "ru",
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = predict_languages(spark, identifier, [*corpus.EDGE_CASE_TEXTS, "² Ⅷ 🙂 _"])
    assert [row.lang_pred == "und" for row in rows] == [True] * 4 + [False] * 4 + [True]
    assert all(
        (row.score, row.ambiguous) == (0, True)
        for row in rows
        if row.lang_pred == "und"
    )


def test_preserves_duplicate_rows_and_extra_columns(spark, identifier):
    docs_df = corpus.with_conflicting_columns(
        create_texts_df(spark, [(None, "thing whatly")] * 2), "score", "features"
    )
    first, second = identifier.predict(docs_df).collect()
    assert first == second and (first.lang_pred, first.features, first["a.b"]) == (
        "en",
        "other",
        "other",
    )


def test_filtering_on_prediction_evaluates_udf_once(
    spark, identifier, corpus_dir, capsys
):
    identifier.predict(DOCUMENTS.read(spark, corpus_dir)).where(
        "NOT ambiguous"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(
    spark, identifier
):
    docs_df = corpus.with_conflicting_columns(
        create_small_dataframe(spark, corpus.DOCS[::-1] * 2, DOCUMENTS.ddl),
        "draw",
        "place",
    )
    counts_df = (
        language_id._sample_training_examples(docs_df, 41, 64, seed=1)
        .groupBy("lang")
        .count()
    )
    assert dict(counts_df.collect()) == dict.fromkeys(SYLLABLES, 10)
    assert np.array_equal(
        fit_language_identifier(docs_df, max_examples=120).weights, identifier.weights
    )


def test_fits_with_many_one_or_zero_languages(spark):
    rng = random.Random(3)
    syllables = {
        f"l{n}": ["".join(rng.sample("abcdefghiklmnoprstu", 2)) for _ in range(9)]
        for n in range(12)
    }
    rows = [
        (n, random_text(rng, 60, syllables[lang]), lang, None, None)
        for n, lang in enumerate([*syllables] * 6)
    ]
    test_texts = [
        random_text(rng, 60, lang_syllables) for lang_syllables in syllables.values()
    ]
    for train_rows, expected in [
        (rows, [*syllables]),
        (rows[:1], ["l0"] * 12),
        ([], ["und"] * 12),
    ]:
        identifier = fit_language_identifier(
            create_small_dataframe(spark, train_rows, DOCUMENTS.ddl)
        )
        assert [
            row.lang_pred for row in predict_languages(spark, identifier, test_texts)
        ] == expected


def test_single_language_model_flags_other_scripts_as_ambiguous(spark):
    english_df = create_small_dataframe(
        spark, [row for row in corpus.DOCS if row[2] == "en"], DOCUMENTS.ddl
    )
    texts = [
        random_text(random.Random(2), 60),
        "这是一段中文",
        random_text(random.Random(2), 60, SYLLABLES["ru"]),
    ]
    predictions = predict_languages(spark, fit_language_identifier(english_df), texts)
    assert [(row.lang_pred, row.ambiguous) for row in predictions] == [
        ("en", False),
        ("en", True),
        ("en", True),
    ]
    assert [row.score > 0.9 for row in predictions] == [True, False, False]


def test_predictions_match_closed_form_ridge_regression_with_loss_based_decoding(spark):
    def extract_features(text: str) -> np.ndarray:
        normalized = (
            f" {' '.join(text.lower().replace(',', ' ').replace('.', ' ').split())} "
        )
        counts = np.zeros(256)
        for ngram in (
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
        ):
            counts[
                (
                    reduce(
                        lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32,
                        ngram,
                        0,
                    )
                    >> 8
                )
                % 256
            ] += 1
        return np.sqrt(counts / counts.sum())

    rng = random.Random(5)
    languages = sorted(SYLLABLES)
    rows = [
        (n, random_text(rng, 30, SYLLABLES[languages[n % 4]]), languages[n % 4])
        for n in range(80)
    ]
    model = fit_language_identifier(
        create_small_dataframe(spark, rows, "doc_id int, text string, lang string"),
        n_features=256,
    )
    x = np.array([extract_features(text) for _, text, _ in rows])
    target_bits = np.tile(model.codewords, (20, 1))
    weights = np.linalg.solve(
        x.T @ x / 80 + language_id.RIDGE_PENALTY * np.eye(256), x.T @ target_bits / 80
    )

    texts = [
        f"{random_text(rng, 20, SYLLABLES[a])} {random_text(rng, 8, SYLLABLES[b])}"
        for a in languages
        for b in languages
    ]
    for text, row in zip(texts, predict_languages(spark, model, texts), strict=True):
        losses = (
            model.reliability
            * np.exp(-model.codewords * (extract_features(text) @ weights))
        ).sum(axis=1)
        assert row.lang_pred == languages[losses.argmin()]
        assert row.margin == pytest.approx(np.diff(np.sort(losses))[0], abs=0.01)
