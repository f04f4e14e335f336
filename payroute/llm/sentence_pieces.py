"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

SentencePiece replaces every space with a marker. If no piece has a marker after another character, a text can be
split before each run of markers, and the token ids of these chunks concatenate to those of the whole text.
Each distinct chunk in the corpus is therefore tokenized once, and its ids are joined back by position.

The lookup table has two parts. The most frequent chunks, up to a size limit, are broadcast so that no common word
becomes a hot key. The rest are partitioned by chunk. Raw texts are never shuffled: each is represented by the ranks
of its frequent chunks, with placeholders that are later replaced by the ids of its rare chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit
from sentencepiece import SentencePieceProcessor

from payroute.llm.arrays import sizes_to_offsets
from payroute.llm.text import rebatch_by_bytes, utf8
from payroute.llm.varints import packed, decode_varints
from payroute.runtime import StagedTable

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Chunks are also split at these characters, wherever no piece joins them to the adjacent character.
CHUNK_DELIMITERS = b"\n,."
# A protobuf field that overrides a model's normalizer when appended to it: no character map, no dummy prefix
# and no whitespace trimming. Chunks come from text that is already normalized.
IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Bytes of text to chunk per batch. The encoded ranks take about a quarter of that.
BATCH_BYTES = 2 << 20
# Sampled texts are chunked twice and all their chunks look frequent, so cap the sample even for a small corpus.
MAX_SAMPLE_SHARE = 0.25
# Rank reserved for rare chunks; the ranks of frequent chunks start after it.
RARE_CHUNK_PLACEHOLDER = 0


class Chunks(NamedTuple):
    """Dictionary-encoded chunks of a batch of texts.

    Text ``i`` spans chunks ``bounds[i]`` to ``bounds[i + 1]``, and chunk ``j`` is ``spellings[kinds[j]]``.
    """

    spellings: pa.Array
    kinds: np.ndarray
    bounds: np.ndarray


class PieceModel:
    """A SentencePiece model broadcast to the executors. Models whose pieces cross word boundaries are rejected."""

    def __init__(self, spark: SparkSession, path: str):
        model_proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if SPACE_MARKER not in pieces or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        ):
            raise ValueError(
                f"the pieces of {path} can reach across words, so it cannot encode word by word"
            )
        # Byte pairs found in no piece are safe to split. Without byte fallback none is: unknowns might share an id.
        self._apart = np.full((256, 256), "<0x00>" in pieces)
        self._apart[
            tuple(zip(*{pair for piece in pieces for pair in pairwise(piece.encode())}))
        ] = False
        # Workers reuse a broadcast value across tasks, so it also caches the processors created there.
        self._shared = spark.sparkContext.broadcast({"definition": model_proto})

    def cut(self, texts: Sequence[bytes]) -> Chunks:
        """Normalize texts and split them into chunks at space markers and delimiters."""
        normalized = list(map(self._processor().normalize, texts))
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, normalized)))
        first, second, third = SPACE_MARKER.encode()
        markers = np.flatnonzero(data == first)
        markers = markers[(data[markers + 1] == second) & (data[markers + 2] == third)]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = is_split[
            markers[np.diff(markers, prepend=-1) != len(SPACE_MARKER.encode())]
        ] = True
        is_delimiter = np.any([data == byte for byte in CHUNK_DELIMITERS], axis=0)
        candidates = np.flatnonzero(is_delimiter[:-1] | is_delimiter[1:]) + 1
        is_split[candidates[self._apart[data[candidates - 1], data[candidates]]]] = True
        splits = np.flatnonzero(is_split)
        chunks = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        encoded = chunks.dictionary_encode()
        return Chunks(
            encoded.dictionary.cast(pa.binary()),
            encoded.indices.to_numpy(),
            splits.searchsorted(text_offsets),
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Return the varint-encoded token ids of each chunk."""
        ids = (
            self._processor(IDENTITY_NORMALIZER_SPEC).encode(
                chunks.to_pylist(), num_threads=1
            )
            if len(chunks)
            else []
        )
        return packed(
            np.fromiter(chain.from_iterable(ids), np.int32),
            sizes_to_offsets(list(map(len, ids))),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, or to null if the list is null or contains a null."""
        processor = self._processor()
        id_arrays = (
            (
                ids.values.to_numpy()
                if ids.is_valid and not ids.values.null_count
                else None
            )
            for ids in id_lists
        )
        return pa.array(
            (
                None if ids is None else processor.decode(ids.tolist()) or ""
                for ids in id_arrays
            ),
            pa.string(),
        )

    def _processor(self, override: bytes = b"") -> SentencePieceProcessor:
        cache = self._shared.value
        if override not in cache:
            cache[override] = SentencePieceProcessor(
                model_proto=cache["definition"] + override
            )
        return cache[override]


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    decode: bool = False,
    frequent_bytes: int = 24 << 20,
    sample_rows: int = 32_000,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for every row: the model's encoding of the whole text, without BOS or EOS ids.

    With ``decode``, the task that assembles the ids also adds their decoded ``text``. The most frequent chunks
    in a sample of up to ``sample_rows`` rows are broadcast, up to a total of ``frequent_bytes``. Both limits only
    affect whether a chunk is broadcast or shuffled and never change the ids.

    Null and empty texts have no ids, and invalid UTF-8 bytes are treated as U+FFFD. Texts are never truncated.
    Duplicate rows are preserved, and ``doc_id`` may be null or shared by different texts. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), utf8())
    frequent_table = _frequent_chunks(texts, model, frequent_bytes, sample_rows)
    sc = docs.sparkSession.sparkContext
    chunks_bc, ids_bc = (
        sc.broadcast(frequent_table[name].combine_chunks()) for name in ("chunk", "ids")
    )

    def encode_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_bytes(batches, BATCH_BYTES):
            ranks, rare_chunks = _encode_frequent_chunks(
                model.cut(table["text"].to_pylist()), chunks_bc.value
            )
            yield from table.drop("text").append_column("ranks", ranks).append_column(
                "rare", rare_chunks
            ).to_batches()

    def assemble_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_bytes(batches, BATCH_BYTES // 4, "ranks"):
            doc_id, ranks, rare_ids = (
                column.combine_chunks() for column in table.columns
            )
            encoded = pa.record_batch(
                {
                    "doc_id": doc_id,
                    "ids": _assemble_token_ids(ranks, ids_bc.value, rare_ids.flatten()),
                }
            )
            yield (
                encoded.append_column("text", model.decode(encoded["ids"]))
                if decode
                else encoded
            )

    # The join key depends only on the row, so both consumers of ranked_docs agree on it, even after executor loss.
    join_keys = ["id_part", "text_part"]
    keyed_texts = texts.selectExpr(
        "*", "zeroifnull(doc_id) AS id_part", "xxhash64(text) AS text_part"
    )
    ranked_docs = keyed_texts.mapInArrow(
        encode_ranks,
        "doc_id bigint, id_part bigint, text_part bigint, ranks binary, rare array<binary>",
    )
    chunk_ids = _lookup_chunk_ids(
        ranked_docs.selectExpr(*join_keys, "posexplode(rare) AS (position, chunk)"),
        model,
    )
    ordered_ids = expr("sort_array(collect_set(struct(position, ids))).ids AS rare_ids")
    rare_ids = chunk_ids.repartition(*join_keys).groupBy(*join_keys).agg(ordered_ids)
    # Heavily duplicated rows have only frequent chunks and need no join match, so salt their key to avoid skew.
    salted = ranked_docs.withColumn(
        "text_part", expr("IF(size(rare) = 0, spark_partition_id(), text_part)")
    )
    joined = salted.join(rare_ids, join_keys, "left").select(
        "doc_id", "ranks", "rare_ids"
    )
    return joined.mapInArrow(
        assemble_ids,
        "doc_id bigint, ids array<int>" + (", text string" if decode else ""),
    )


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into ``text``, keeping all rows and all other columns.

    An empty list decodes to an empty string. A list that is null or contains a null decodes to null, and an
    unknown id raises an error.
    """

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return encoded.withColumn("text", decode_udf("ids"))


def _frequent_chunks(
    texts: DataFrame, model: PieceModel, max_bytes: int, sample_rows: int
) -> pa.Table:
    """Build the broadcast lookup table of ``chunk`` and ``ids``, ordered by descending frequency, then by length."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in rebatch_by_bytes(batches, BATCH_BYTES):
            distinct_chunks, indices, _ = model.cut(text_batch["text"].to_pylist())
            yield pa.record_batch({"chunk": distinct_chunks, "n": np.bincount(indices)})

    @arrow_udf("binary")
    def segment_udf(chunks: pa.Array) -> pa.Array:
        return model.segment(chunks)

    sample = texts.select("text").sample(
        min(MAX_SAMPLE_SHARE, sample_rows / max(texts.count(), 1)), seed=0
    )
    counts = (
        sample.mapInArrow(count_chunks, "chunk binary, n bigint")
        .groupBy("chunk")
        .agg(expr("sum(n) AS n"))
    )
    # Log-scale frequency and length give a few thousand buckets, each included or excluded as a whole.
    bucketed = StagedTable(
        counts.selectExpr(
            "chunk", "int(8 * log2(length(chunk))) - 256 * int(log2(n)) AS grade"
        )
    )
    sizes = sorted(
        bucketed.rows.groupBy("grade").agg(expr("sum(length(chunk) + 8)")).collect()
    )
    running_totals = accumulate(size for _, size in sizes)
    cutoff = next(
        (
            grade
            for (grade, _), total in zip(sizes, running_totals, strict=True)
            if total > max_bytes
        ),
        256,
    )
    table = (
        bucketed.rows.where(f"grade < {cutoff}")
        .withColumn("ids", segment_udf("chunk"))
        .toArrow()
    )
    bucketed.discard()
    return table.sort_by("grade")


def _encode_frequent_chunks(
    chunks: Chunks, frequent_chunks: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Return each text's varint-encoded chunk ranks and its list of rare chunks, which get a placeholder rank."""
    distinct_chunks, indices, offsets = chunks
    matches = pc.index_in(frequent_chunks, distinct_chunks)
    rank_lookup = np.full(len(distinct_chunks), RARE_CHUNK_PLACEHOLDER, np.int32)
    rank_lookup[matches.drop_null().to_numpy()] = (
        RARE_CHUNK_PLACEHOLDER + 1 + pc.indices_nonzero(matches.is_valid()).to_numpy()
    )
    ranks = rank_lookup[indices]
    rare_positions = np.flatnonzero(ranks == RARE_CHUNK_PLACEHOLDER)
    return packed(ranks, offsets), pa.ListArray.from_arrays(
        rare_positions.searchsorted(offsets),
        distinct_chunks.take(indices[rare_positions]),
    )


def _lookup_chunk_ids(rare_chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``chunk`` with its ``ids``, streaming each sorted partition so that each chunk is tokenized once."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_chunk = last_ids = pa.array([], pa.binary())
        for batch in batches:
            encoded = batch["chunk"].dictionary_encode()
            chunks = encoded.dictionary
            n_reused = int(chunks[:1].equals(last_chunk))
            ids = pa.concat_arrays(
                [last_ids[:n_reused], model.segment(chunks[n_reused:])]
            )
            yield batch.drop_columns("chunk").append_column(
                "ids", ids.take(encoded.indices)
            )
            last_chunk, last_ids = chunks[-1:], ids[-1:]

    schema = (
        rare_chunks.drop("chunk").withColumn("ids", lit(None).cast("binary")).schema
    )
    return (
        rare_chunks.repartition("chunk")
        .sortWithinPartitions("chunk")
        .mapInArrow(tokenize_partition, schema)
    )


def _assemble_token_ids(
    encoded_ranks: pa.Array, frequent_ids: pa.Array, rare_ids: pa.Array
) -> pa.Array:
    """Build each text's list of token ids. ``rare_ids`` has one entry per placeholder, in text order."""
    ranks, text_offsets = decode_varints(encoded_ranks)
    lookup_indices = ranks - (RARE_CHUNK_PLACEHOLDER + 1)
    lookup_indices[ranks == RARE_CHUNK_PLACEHOLDER] = len(frequent_ids) + np.arange(
        len(rare_ids)
    )
    ids, chunk_offsets = decode_varints(
        pa.concat_arrays([frequent_ids, rare_ids]).take(lookup_indices)
    )
    return pa.ListArray.from_arrays(chunk_offsets[text_offsets], ids)
