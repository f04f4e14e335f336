from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import product

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payroute.llm import tokenizing
from payroute.llm.packing import Piece, fill_sequences, solve_subset_sum, pack_documents
from payroute.llm.queries import TOKENIZER_FILE, pack_sequences
from payroute.llm.tokenizing import TokenEncoder
from tests.llm import corpus
from tests.support import sample_dir

HYPOTHESIS_SETTINGS = hypothesis.settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x1f\x85\xa0\N{COMBINING ACUTE ACCENT}'s1ΣİJÉя.!",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.fixture(scope="module")
def encoder(spark):
    return TokenEncoder(spark, tokenizer_path(), by_word=True)


@HYPOTHESIS_SETTINGS
@hypothesis.given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 3), max_size=6),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force_optimum(length_counts, capacity):
    selected = solve_subset_sum(sorted(length_counts.items(), reverse=True), capacity)
    sums = (
        np.dot(counts, [*length_counts])
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    assert sum(length * count for length, count in selected.items()) == max(
        total for total in sums if total <= capacity
    )
    assert all(count <= length_counts[length] for length, count in selected.items())


def test_packing_prefers_exact_fit_over_greedy_and_splits_only_when_needed():
    def pack_lengths(lengths: list[int], max_slack: int) -> list[list[int]]:
        documents = [
            Piece(n, n, length, 0, bytes(4 * length))
            for n, length in enumerate(lengths)
        ]
        return [
            sorted(piece.length for piece in pieces)
            for pieces in fill_sequences(documents, 10, max_slack, 99)
        ]

    assert pack_lengths([5, 4, 4, 3, 2, 2], max_slack=10) == [[2, 3, 5], [2, 4, 4]]
    assert pack_lengths([7, 7, 26], max_slack=4) == [[10], [10], [7], [7], [6]]
    assert pack_lengths([7, 7, 6], max_slack=2) == [[3, 7], [4, 6]]


@HYPOTHESIS_SETTINGS
@hypothesis.given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, parts):
    assert encoder.encode(["".join(parts).encode()]) == [
        ids_of("".join(parts))[:-1].tobytes()
    ]


def test_encodes_characters_before_punctuation_despite_cache_eviction(
    encoder, ids_of, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 5000)
    for start in range(0, 0x500, 100):
        text = " ".join(
            f"{chr(code_point)} A{chr(code_point)}.!"
            for code_point in range(start, start + 150)
        )
        assert encoder.encode([text.encode(), b""]) == [
            ids_of(text)[:-1].tobytes(),
            b"",
        ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    with pytest.raises(ValueError, match="other ids word by word"):
        TokenEncoder(spark, tokenizer_path("byte_bpe_50k.json"), by_word=True)
    encoder = TokenEncoder(spark, tokenizer_path("byte_bpe_50k.json"))
    (sequence,) = pack_documents(
        corpus.create_texts_df(spark, [(1, "Two  words\n")]), encoder, end_id=50256
    ).collect()
    ids = np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens].tolist()
    assert (
        Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).decode(ids)
        == "Two  words\n"
    )


def test_every_token_belongs_to_exactly_one_piece(spark, corpus_dir, ids_of):
    pieces = pack_sequences(spark, corpus_dir).toPandas()
    assert set(pieces.doc_id) == {row[0] for row in corpus.DOCS}
    for doc_id, text, *_ in corpus.DOCS:
        ids, doc_pieces = ids_of(text), pieces[pieces.doc_id == doc_id].sort_values(
            "start"
        )
        assert [*doc_pieces.start, len(ids)] == [
            0,
            *doc_pieces.length.cumsum(),
        ] and set(doc_pieces.doc_tokens) == {len(ids)}
        assert doc_pieces.ids_crc32.tolist() == [
            zlib.crc32(ids[start : start + n])
            for start, n in zip(doc_pieces.start, doc_pieces.length)
        ]
    for _, seq_pieces in pieces.sort_values("offset").groupby("sequence_id"):
        assert (
            seq_pieces.offset == seq_pieces.length.cumsum() - seq_pieces.length
        ).all() and seq_pieces.length.sum() <= 2048


def test_sample_data_needs_little_padding_and_few_splits(spark):
    pieces = pack_sequences(spark, sample_dir("sf0.01")).toPandas()
    assert pieces.length.sum() > 0.995 * 2048 * pieces.sequence_id.nunique()
    assert (
        len(pieces) < 1.03 * np.ceil(pieces[pieces.start == 0].doc_tokens / 2048).sum()
    )


def test_packs_null_and_duplicate_rows_and_pads_unless_length_is_power_of_two(
    spark, encoder, ids_of
):
    rows = [
        (None, "a b c d e f"),
        (1, "a b c d e f g"),
        (1, "a b c d e f g"),
        (2, "a " * 11),
        (3, None),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, rows), "ids", "sequence_id"
    ).coalesce(1)
    sequences = pack_documents(
        docs, encoder, 1, capacity=12, max_slack=12, pad_id=9
    ).collect()
    assert sorted((row.n_tokens, len(row.ids) // 4) for row in sequences) == [
        (7, 12),
        (8, 8),
        (9, 12),
        (12, 12),
    ]
    assert all(
        set(np.frombuffer(row.ids, "<u4")[row.n_tokens :]) <= {9} for row in sequences
    )
    packed_pieces = [
        (p.doc_id, bytes(row.ids[4 * p.offset :][: 4 * p.length]))
        for row in sequences
        for p in row.pieces
    ]
    assert Counter(packed_pieces) == Counter(
        (doc_id, ids_of(text).tobytes()) for doc_id, text in rows
    )
    assert len({piece.row_id for row in sequences for piece in row.pieces}) == len(rows)
