"""Chunked encoding must produce exactly the same token IDs as running SentencePiece on the full text."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from payroute.llm.arrays import sizes_to_offsets
from payroute.llm.queries import PIECE_MODEL_FILE, round_trip_pieces, tokenizer_path
from payroute.llm.sentence_pieces import (
    SPACE_MARKER,
    PieceModel,
    decode_ids,
    encode_texts,
)
from payroute.llm.varints import packed, decode_varints
from payroute.runtime import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows, configured, sample_dir

TEXT_FRAGMENTS = [
    " ",
    " ",
    "   ",
    " " * 17,
    SPACE_MARKER,
    "\n",
    "\r\n",
    "\t",
    "the",
    "ing",
    "A",
    ";",
    "42",
    "é",
    "🙂",
    "中",
]
TEXT_FRAGMENTS += ["<s>", "\x00", "▂", "�", "<0x0A>", "\xa0", ".", ",", "...", ")", '"']


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def model(spark) -> PieceModel:
    return PieceModel(spark, tokenizer_path(PIECE_MODEL_FILE))


def write_modified_model(output_dir: Path, extra_fields: bytes) -> str:
    (output_dir / "altered.model").write_bytes(
        Path(tokenizer_path(PIECE_MODEL_FILE)).read_bytes() + extra_fields
    )
    return str(output_dir / "altered.model")


def edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(400)
    ]
    rows = (
        [row[:2] for row in corpus.DOCS]
        + list(enumerate(texts))
        + [(1, "x" * 50_000), (2, " " * 5_000)]
    )
    return (
        rows
        + rows[:5]
        + [(None, "no id"), (None, "no id either"), (0, "no id"), (None, None)]
    )


@pytest.mark.parametrize(
    "limits", [{}, {"frequent_bytes": 0}, {"frequent_bytes": 3000, "sample_rows": 50}]
)
def test_edge_cases_match_full_text_encoding_for_frequent_and_rare_chunks(
    spark, model, library, limits
):
    rows = edge_case_rows()
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, rows), "ids", "chunk", "ranks", "rare"
    ).repartition(3)
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = [
        (doc_id, ids, library.decode(ids) if ids else "") for doc_id, ids in encoded
    ]
    assert_same_rows(decode_ids(encode_texts(docs, model, **limits), model), expected)


def test_each_distinct_chunk_is_segmented_once(spark):
    class CountingPieceModel(PieceModel):
        def segment(self, chunks):
            n_segmented.add(len(chunks))
            return super().segment(chunks)

    n_segmented = spark.sparkContext.accumulator(0)
    docs = corpus.create_texts_df(
        spark, [(doc_id, f"the w{doc_id % 40} the") for doc_id in range(400)]
    ).repartition(4)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        encode_texts(
            docs,
            CountingPieceModel(spark, tokenizer_path(PIECE_MODEL_FILE)),
            frequent_bytes=20,
        ).collect()
    assert n_segmented.value == 41


def test_invalid_utf8_is_encoded_as_replacement_character(spark, model, library):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61E29620FF62E2') AS text")
    assert encode_texts(docs, model).first().ids == library.encode("a�� �b�")


def test_supports_model_with_whitespace_trimming_and_no_dummy_prefix(spark, tmp_path):
    path = write_modified_model(tmp_path, b"\x1a\x04\x18\x00\x20\x01")
    processor = SentencePieceProcessor(model_file=path)
    rows = edge_case_rows()[240:]
    assert processor.encode("  a   b ") == processor.encode("a b")
    encoded = encode_texts(
        corpus.create_texts_df(spark, rows),
        PieceModel(spark, path),
        frequent_bytes=2000,
    )
    assert_same_rows(
        encoded, [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    )


def test_rejects_model_with_multiword_piece(spark, tmp_path):
    piece = f"of{SPACE_MARKER}the".encode()
    with pytest.raises(ValueError, match="across words"):
        PieceModel(
            spark,
            write_modified_model(
                tmp_path, bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
            ),
        )


def test_decoding_preserves_rows_and_columns(spark, model, library):
    rows = [
        (1, None, "old"),
        (2, [], "old"),
        (3, [5, None], "old"),
        (4, library.encode("two words"), "old"),
    ]
    decoded = decode_ids(
        create_small_dataframe(spark, rows, "n int, ids array<bigint>, text string"),
        model,
    )
    assert_same_rows(
        decoded.select("n", "text"), [(1, None), (2, ""), (3, None), (4, "two words")]
    )


def test_round_trip_digests_match_sentencepiece(
    spark, library, corpus_dir, empty_corpus_dir
):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        ids = library.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), library.decode(ids) if ids else ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    for data_dir in (sample_dir(), corpus_dir, empty_corpus_dir):
        docs = corpus.run_sql(
            "SELECT doc_id, text FROM documents", data_dir
        ).to_pylist()
        assert_same_rows(
            round_trip_pieces(spark, data_dir),
            [build_expected_row(**doc) for doc in docs],
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**31 - 1) | st.sampled_from([0, 127, 128, 16383, 16384])
        ),
        min_size=1,
    )
)
def test_varint_round_trip(lists):
    encoded = packed(
        np.array(sum(lists, []), np.int32), sizes_to_offsets(list(map(len, lists)))
    )
    for n_skipped in (0, 1):
        decoded, offsets = decode_varints(encoded[n_skipped:])
        assert [
            decoded[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == lists[n_skipped:]
