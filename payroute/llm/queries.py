"""Jobs that run each corpus operator on the tables in a data directory, using production parameters."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    crc32,
    expr,
    inline,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from payroute.llm.blocks import repartition_across_cores
from payroute.llm.capture_index import index_captures
from payroute.llm.divergence import source_divergence
from payroute.llm.embedding_dedup import embedding_groups
from payroute.llm.language_id import PREDICTION_FIELDS, fit_language_identifier
from payroute.llm.language_model import score_corpus
from payroute.llm.mixing import plan_mixture
from payroute.llm.packing import pack_documents
from payroute.llm.prefix_trie import build_prefix_trie
from payroute.llm.pseudonyms import pseudonymize
from payroute.llm.quality import evaluate_quality
from payroute.llm.repeats import remove_repeats
from payroute.llm.sentence_pieces import PieceModel, encode_texts
from payroute.llm.simhash import simhash_groups
from payroute.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from payroute.llm.text import WHITESPACE_PATTERN
from payroute.llm.tokenizing import ID_BYTES, TokenEncoder
from payroute.llm.warc import write_archives

logger = logging.getLogger(__name__)

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SECRET_SETTING = "spark.payroute.pseudonym.secret"


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = fit_language_identifier(docs.where(~_is_held_out(4)))
    return model.predict(repartition_across_cores(docs, "doc_id")).select(
        "doc_id", _is_held_out(4), *PREDICTION_FIELDS
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id among its near duplicates."""
    groups = simhash_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sampling schedule, one row per draw, that upweights small sources and preserves the corpus size."""
    mixture = plan_mixture(_read_documents(spark, data_dir))
    return mixture.schedule().withColumn("exponent", lit(mixture.exponent))


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each document piece."""
    return packed_pieces(DOCUMENTS.read(spark, data_dir), tokenizer_dir).drop("ids")


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and return each text with the replacement positions."""
    pseudonymized = pseudonymize(
        DOCUMENTS.read(spark, data_dir), pseudonym_secret(spark)
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(pseudonyms)) AS n_replaced", "pseudonyms"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a corpus language model, with a seventh ``held_out``."""
    scores = score_corpus(_read_documents(spark, data_dir), training=~_is_held_out(7))
    return scores.select("doc_id", _is_held_out(7), *scores.columns[1:])


def filter_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs calibrated for its language."""
    evaluated = evaluate_quality(
        _read_documents(spark, data_dir), LABELS.read(spark, data_dir)
    )
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return evaluated.select("doc_id", *base_cols, "kept", "failed_rules", "risk_bound")


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and return the capture index built by reading them back."""
    index = index_captures(
        write_archives(
            repartition_across_cores(PAGES.read(spark, data_dir), "page_id"), out_dir
        )
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(
        *record_cols, "url_key", "captured_at", "capture_no", "position"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents and return word counts and a digest of the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    deduplicated = remove_repeats(DOCUMENTS.read(spark, data_dir), window=13)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is the representative."""
    return embedding_groups(
        spark.read.parquet(f"{data_dir}/{EMBEDDINGS.file_name}"), threshold=0.98
    )


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's term divergence from other sources in its language, and its most overrepresented terms."""
    return source_divergence(
        DOCUMENTS.read(spark, data_dir), min_docs=30, smoothing=5, top_terms=50
    )


def find_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trie of all conversations, with the amount of text saved by processing each shared prefix once."""
    return build_prefix_trie(CONVERSATIONS.read(spark, data_dir))


def round_trip_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = PieceModel(spark, tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return encode_texts(DOCUMENTS.read(spark, data_dir), model, decode=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def packed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, position: str | None = None
) -> DataFrame:
    """Pack ``docs`` and return one row per piece, with its slice of the sequence's ``ids`` and their checksum."""
    encoder = TokenEncoder(
        docs.sparkSession, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), by_word=True
    )
    sequences = pack_documents(
        docs, encoder, END_ID, SEQUENCE_TOKENS, position=position
    )
    ids_slice = expr(
        f"substring(ids, int({ID_BYTES} * offset + 1), int({ID_BYTES} * length))"
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", ids_slice
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return f"{tokenizer_dir}/{file_name}"


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or a public default that is suitable only for testing."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return secret or "public, for trials only"


def require_secret(spark: SparkSession) -> None:
    """Exit if no secret is configured, since anyone could reverse the resulting pseudonyms."""
    if not spark.conf.get(SECRET_SETTING, None):
        raise SystemExit(
            f"set {SECRET_SETTING} to a secret of your own, for example in Spark's properties file"
        )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(DOCUMENTS.read(spark, data_dir), "doc_id")


def _is_held_out(n_buckets: int) -> Column:
    """Flag the ids in one of ``n_buckets`` hash buckets, using CRC32 so other tools can reproduce the split."""
    return expr(f"crc32(binary(string(doc_id))) % {n_buckets} <=> 2").alias("held_out")
