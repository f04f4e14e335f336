"""Language identification with error-correcting output codes.

Each language is assigned a codeword of +1 and -1 values (Dietterich and Bakiri, 1995). One binary
classifier per bit is trained on hashed character n-grams. The prediction is the language with the nearest
codeword, which tolerates a few bit errors. Distance is the exponential loss, with each bit weighted by its
classifier's reliability for that language (loss-weighted decoding; Escalera et al., 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from payroute.llm.text import utf8
from payroute.runtime import collect_at_most, create_small_dataframe

UNDETERMINED = "und"
PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "margin": "double",
    "ambiguous": "boolean",
}

MAX_NGRAM = 3
RIDGE_PENALTY = 1e-3
# Inverse temperature of the softmax that converts losses to scores.
SHARPNESS = 5.0
# Map ASCII digits, punctuation and control characters to spaces, since they carry little language signal.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier.

    ``codewords`` and ``reliability`` have one row per language, and ``weights`` has one row per feature.
    Each has one column per bit. A single-language model uses a uniform n-gram distribution as a background
    class in the second row.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame, min_margin: float = 0.15) -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``ambiguous`` from each row's full ``text``.

        Rows are classified independently. ``margin`` is the loss gap between the two nearest codewords, about
        1.3 for plain prose. Predictions below ``min_margin`` are ambiguous, as are evenly mixed languages and
        unknown scripts. Ties are broken alphabetically. If the text is null or has no letters, or the model has
        no languages, the prediction is ``und`` and ambiguous, with score and margin 0.

        All rows, including duplicates, and other columns are preserved. Existing columns with these four names
        are overwritten. Empty input returns no rows.
        """

        @arrow_udf(
            ", ".join(
                f"{name} {sql_type}" for name, sql_type in PREDICTION_FIELDS.items()
            )
        )
        def identify(texts: pa.Array) -> pa.Array:
            outputs = np.zeros((len(texts), self.weights.shape[1]))
            is_valid = np.zeros(len(texts), bool)
            for row, text in enumerate(texts):
                features = ngram_features(text.as_py(), len(self.weights))
                if features is not None and self.languages:
                    outputs[row], is_valid[row] = features @ self.weights, True
            best_class, score, margin = np.full(
                len(texts), len(self.languages)
            ), *np.zeros((2, len(texts)))
            if is_valid.any():
                best_class[is_valid], score[is_valid], margin[is_valid] = self.decode(
                    outputs[is_valid]
                )
            labels = pa.array([*self.languages, UNDETERMINED]).take(best_class)
            ambiguous = ~is_valid | (margin < min_margin)
            return pa.StructArray.from_arrays(
                [labels, score, margin, ambiguous], list(PREDICTION_FIELDS)
            )

        # The explode blocks predicate pushdown, which would rerun the UDF when filtering on the prediction.
        predictions = docs.withColumn("lang_pred", explode(array(identify(utf8()))))
        return predictions.withColumns(
            {name: col("lang_pred")[name] for name in PREDICTION_FIELDS}
        )

    def decode(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest codeword's index, score and margin for each row of classifier outputs."""
        positive_weights, negative_weights = (
            self.reliability * (self.codewords == bit) for bit in (1, -1)
        )
        losses = (
            np.exp(-outputs) @ positive_weights.T + np.exp(outputs) @ negative_weights.T
        )
        loss_gaps = np.sort(losses) - losses.min(axis=1, keepdims=True)
        best_class = losses.argmin(axis=1)
        score = 1 / np.exp(-SHARPNESS * loss_gaps).sum(axis=1)
        is_language = best_class < len(self.languages)
        return (
            best_class * is_language,
            np.where(is_language, score, 1 - score),
            loss_gaps[:, 1] * is_language,
        )


def fit_language_identifier(
    labeled_docs: DataFrame,
    max_examples: int = 4000,
    n_features: int = 4096,
    seed: int = 13,
) -> LanguageIdentifier:
    """Train a classifier on the full ``text`` and the ``lang`` label of at most ``max_examples`` rows.

    ``max_examples`` is split evenly across languages and must be at least the number of languages. Examples
    are sampled by a hash of ``doc_id``, so row order does not matter, and are collected to the driver as
    ``n_features`` float16 values each. Rows are deduplicated, and those with a null ``lang`` or no letters are
    skipped. Empty input produces a model with no languages. Other columns are ignored.
    """
    examples = _sample_training_examples(
        labeled_docs, max_examples, n_features, seed
    ).toArrow()
    order = np.lexsort([examples[name].to_numpy() for name in ("place", "lang")])
    languages, classes = np.unique(
        examples["lang"].to_numpy()[order], return_inverse=True
    )
    feature_rows = [
        np.frombuffer(examples["features"][row].as_buffer(), np.float16)
        for row in order
    ]
    features = np.array(feature_rows, np.float32).reshape(-1, n_features)

    if len(languages) == 1:
        features = np.vstack(
            [features, np.full((2, n_features), n_features**-0.5, np.float32)]
        )
        classes = np.append(classes, [1, 1])
    codewords = make_codewords(classes.max(initial=-1) + 1, seed)

    def get_sample_weights(mask: np.ndarray) -> np.ndarray:
        """Return class-balanced sample weights for the rows selected by ``mask``."""
        return (
            mask
            / np.maximum(np.bincount(classes, mask), 1)[classes]
            / max(len(codewords), 1)
        )

    # Estimate each bit's reliability with two-fold cross-validation.
    targets = codewords[classes]
    is_even = np.arange(len(classes)) % 2 == 0
    even_model_outputs, odd_model_outputs = (
        features @ _fit_bit_classifiers(features, targets, get_sample_weights(fold))
        for fold in (is_even, ~is_even)
    )
    sample_weights = get_sample_weights(np.ones(len(classes)))
    accuracy = np.full(codewords.shape, 1e-4)
    np.add.at(
        accuracy,
        classes,
        sample_weights[:, None]
        * (
            np.where(is_even[:, None], odd_model_outputs, even_model_outputs) * targets
            > 0
        ),
    )
    reliability = accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageIdentifier(
        tuple(languages),
        codewords,
        reliability,
        _fit_bit_classifiers(features, targets, sample_weights),
    )


def make_codewords(n_languages: int, seed: int) -> np.ndarray:
    """Build an exhaustive code for up to seven languages; otherwise pick the best-separated of 200 random codes."""
    if n_languages <= 7:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(200)),
        key=lambda code: np.triu(code @ code.T, 1).max(),
    )


def ngram_features(text: bytes, n_features: int) -> np.ndarray | None:
    """Return square-rooted relative frequencies of hashed character n-grams, or None if the text has no letters."""
    normalized = (
        b" ".join([b"", *text.translate(LETTERS_ONLY).split(), b""])
        .decode(errors="replace")
        .lower()
    )
    if not any(map(str.isalpha, normalized)):
        return None
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    counts = np.zeros(n_features, np.int64)
    for offset in range(MAX_NGRAM):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        counts += np.bincount((hashes >> 8) % n_features, minlength=n_features)
    return np.sqrt(counts / counts.sum(), dtype=np.float32)


def _sample_training_examples(
    labeled_docs: DataFrame, max_examples: int, n_features: int, seed: int
) -> DataFrame:
    """Select and featurize the rows with the smallest hashes per language, skipping texts with no letters.

    Rows are prefiltered so that only a small multiple of the sample size is shuffled.
    """
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1) / 2.0**63
    keyed_docs = labeled_docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), sample_key.alias("draw"), "text"
    )
    lang_counts = collect_at_most(
        keyed_docs.groupBy("lang").agg(approx_count_distinct("draw")),
        max_examples,
        "the label set",
    )
    max_per_lang = max_examples // max(len(lang_counts), 1)
    fractions = create_small_dataframe(
        keyed_docs.sparkSession,
        [(lang, 4 * max_per_lang / n) for lang, n in lang_counts],
        "lang string, limit double",
    )
    candidates = keyed_docs.join(broadcast(fractions), "lang").where(
        r"IF(draw < limit, text RLIKE r'\p{L}', false)"
    )
    rank = (
        row_number()
        .over(Window.partitionBy("lang").orderBy("draw", "text"))
        .alias("place")
    )
    sampled = (
        candidates.distinct()
        .select("lang", rank, utf8())
        .where(col("place") <= max_per_lang)
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_rows = (
                ngram_features(text.as_py(), n_features) for text in batch["text"]
            )
            features = pa.array(
                [
                    row if row is None else row.astype(np.float16).tobytes()
                    for row in feature_rows
                ],
                pa.binary(),
            )
            yield batch.select(["lang", "place"]).append_column("features", features)

    return sampled.mapInArrow(
        featurize, "lang string, place int, features binary"
    ).where("features IS NOT NULL")


def _fit_bit_classifiers(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    n_iterations: int = 25,
) -> np.ndarray:
    """Fit one ridge classifier per column of ``targets``, solving them all at once by conjugate gradient."""
    sample_weights = sample_weights[:, None].astype(np.float32)
    residual = features.T @ (sample_weights * targets.astype(np.float32))
    weights = np.zeros_like(residual)
    direction = residual.copy()
    residual_sq = (residual**2).sum(axis=0)
    for _ in range(n_iterations):
        hessian_product = (
            features.T @ (sample_weights * (features @ direction))
            + RIDGE_PENALTY * direction
        )
        step_size = residual_sq / np.maximum(
            (direction * hessian_product).sum(axis=0), 1e-30
        )
        weights += step_size * direction
        residual -= step_size * hessian_product
        residual_sq, prev_residual_sq = (residual**2).sum(axis=0), residual_sq
        direction = (
            residual + residual_sq / np.maximum(prev_residual_sq, 1e-30) * direction
        )
    return weights
