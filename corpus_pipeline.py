"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last return the documents schema and drop
any extra columns. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import hashlib
import logging
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from payroute.llm.blocks import repartition_across_cores, with_stored_position
from payroute.llm.feistel import FeistelCipher
from payroute.llm.language_id import LanguageIdentifier, fit_language_identifier
from payroute.llm.mixing import plan_mixture
from payroute.llm.pseudonyms import pseudonymize
from payroute.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    TOKENIZER_FILE,
    packed_pieces,
    pseudonym_secret,
    require_secret,
    tokenizer_path,
)
from payroute.llm.simhash import drop_near_duplicates
from payroute.llm.tables import DOCUMENTS
from payroute.operators.quality import fingerprint
from payroute.runtime import SESSION_OPTIONS, StagedTable, with_options
from payroute.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)

# Spark defaults to 10,000 rows per Arrow batch, and each task holds several off-heap copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def keep_clear_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    identifier: LanguageIdentifier | None = None,
) -> DataFrame:
    """Drop texts that are null, have no letters or have an ambiguous language (e.g. a tie), and fill null ``lang``.

    If ``identifier`` is omitted, one is fitted on the labeled documents. If none are labeled, a warning is
    logged and every text that contains a letter is kept. Duplicate rows are preserved.
    """
    docs = _prepare_documents(docs)
    identifier = identifier or fit_language_identifier(docs)
    if not identifier.languages:
        logger.warning(
            "no document names its language, so only texts without a letter are dropped"
        )
        return docs.where(r"text RLIKE r'\p{L}'")
    unambiguous_df = identifier.predict(repartition_across_cores(docs, "doc_id")).where(
        "NOT ambiguous"
    )
    return DOCUMENTS.conform(
        unambiguous_df.withColumn("lang", coalesce("lang", "lang_pred"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the smallest id, with ties broken by hash.

    Null and blank texts form a single group. Dissimilar texts are all kept, even if their ids are equal or null.
    """
    return drop_near_duplicates(
        repartition_across_cores(_prepare_documents(docs), "doc_id"),
        SHINGLE_WORDS,
        MAX_BIT_DISTANCE,
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` for changed texts. All rows are kept, and null texts stay null."""
    pseudonymized_df = pseudonymize(_prepare_documents(docs), pseudonym_secret(spark))
    return DOCUMENTS.conform(
        pseudonymized_df.withColumn(
            "n_chars", expr("if(size(pseudonyms) > 0, length(text), n_chars)")
        )
    )


def rebalance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the token count. Null counts as a source.

    Rows are returned in a hash-based read order. Rows with the same id and source are sampled together.
    """
    docs = _prepare_documents(docs)
    return plan_mixture(docs).apply(docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequence pieces. Concatenating ``ids`` by ``offset`` gives a ``sequence_id``'s tokens.

    Sequence ids follow the storage order of ``docs``, and ``row_id`` is a row's index in that order. Every copy of
    a row is packed, and length ties go to the earlier row. A null text produces only the end token.
    """
    positioned_df = with_stored_position(docs, ["doc_id", "text"])
    if positioned_df is None:
        return packed_pieces(_prepare_documents(docs))
    return packed_pieces(_limit_arrow_batch_size(positioned_df), position="position")


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("mixing", rebalance_sources),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the cluster's shared directory and deleted once the next stage completes.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    previous = None
    for _, stage in STAGES:
        result = StagedTable(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = result.read(spark), result
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage under its name in ``out_dir``. The first two outputs contain PII.

    Rerunning after an interruption resumes at the first incomplete stage. Resuming fails if the documents, the
    tokenizer or the pseudonymization secret have changed.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    output = OutputFolder(spark, out_dir, resume=True)
    key_check = FeistelCipher(pseudonym_secret(spark)).permute(0, 2**32, "key check")
    tokenizer_hash = hashlib.sha256(
        Path(tokenizer_path(TOKENIZER_FILE)).read_bytes()
    ).hexdigest()
    output.pin(
        {
            "documents": fingerprint(docs),
            "key_check": key_check,
            "tokenizer": tokenizer_hash,
        }
    )
    for name, stage in STAGES:
        docs = output.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds the documents table"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the stages' results; a stopped run resumes from it",
    )
    args = parser.parse_args(arguments)
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=SESSION_OPTIONS)
        .getOrCreate()
    )
    require_secret(spark)
    run_resumable(spark, args.data, args.out).drop("ids").show()


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return _limit_arrow_batch_size(DOCUMENTS.conform(docs))


def _limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Bind ``docs`` to a session that caps Arrow batch size, unless a cap is set. The caller's session is unchanged."""
    is_limited = docs.sparkSession.conf.get(BATCH_SETTING, None) is not None
    return docs if is_limited else with_options(docs, {BATCH_SETTING: BATCH_BYTES})


if __name__ == "__main__":
    main()
