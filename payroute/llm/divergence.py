"""Measure how term distributions differ between the sources of each language.

Each source assigns a smoothed probability (``share``) to every term in its language's vocabulary, so two sources
differ even on terms that neither contains. All terms absent from a source have the same probability (``floor``).
The pairwise L1 distance therefore starts from a baseline that treats every term as absent from both sources, then
applies two corrections: one for each source's terms, using a histogram of its probabilities, and one for shared
terms, by streaming their postings. The dense term-by-source matrix is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from payroute.llm.arrays import distinct, sum_by_group
from payroute.llm.postings import group_columns, term_frequencies
from payroute.runtime import staged

# Store probabilities as fixed-point integers so that sums do not depend on aggregation order.
FIXED_POINT_SCALE = 10**9


def source_divergence(
    docs: DataFrame,
    min_docs: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    **index_limits: int,
) -> DataFrame:
    """Return distances to other sources and overrepresented terms for each ``lang`` and ``source``.

    A language's vocabulary is the ``V`` terms found in at least ``min_docs`` of its rows. Given ``N`` total
    occurrences, a term with count ``c`` has the fixed-point probability
    ``1 + floor(FIXED_POINT_SCALE * (c + smoothing) / (N + smoothing * V))``.

    When ``part`` is 'pair', ``item`` is another source and ``value`` is the L1 distance between the distributions.
    When ``part`` is 'term', ``item`` is one of the source's ``top_terms`` most overrepresented terms and ``value``
    is its excess over the language-wide probability. ``rank`` orders by ``value`` descending, with ties broken
    by the byte order of ``item``.

    Null texts, languages and sources are treated as empty strings. A source with no vocabulary terms is still
    compared; if the vocabulary is empty, all distances are 0. Texts are not truncated and rows are not
    deduplicated. Other columns are ignored, and empty input returns no rows. ``index_limits`` is passed to
    ``term_frequencies``, which defines how terms are extracted.
    """
    if smoothing < 1 or top_terms < 0:
        raise ValueError(
            "smoothing must be positive and top_terms must not be negative"
        )

    def share_expr(count_sql: str, total_sql: str) -> str:
        numerator = (
            f"CAST({count_sql} + {smoothing} AS decimal(20, 0)) * {FIXED_POINT_SCALE}"
        )
        return f"1 + {numerator} div greatest({total_sql} + {smoothing} * n_terms, 1)"

    frequencies = term_frequencies(docs, min_docs, **index_limits)
    groups = staged(
        _group_sizes(docs, frequencies).selectExpr(
            "*", f"{share_expr('0', 'total')} AS floor"
        )
    )
    shares = frequencies.join(groups, ["lang", "source"]).selectExpr(
        "*", f"{share_expr('occurrences', 'total')} AS share"
    )

    excess_expr = f"share - ({share_expr('lang_occurrences', 'lang_total')}) AS value"
    overrepresented = shares.selectExpr(
        "lang", "source", "term AS item", excess_expr
    ).where("value > 0")
    return _rank_items(_pairwise_distances(groups, shares), "pair").union(
        _rank_items(overrepresented, "term").where(f"rank <= {top_terms}")
    )


def _group_sizes(docs: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return ``total`` occurrences per language and source, plus the language's ``lang_total`` and ``n_terms``."""
    source_totals = frequencies.groupBy("lang", "source").agg(
        expr("sum(occurrences) AS total")
    )
    lang_aggs = expr("sum(occurrences) AS lang_total"), expr(
        "count(DISTINCT term) AS n_terms"
    )
    groups = (
        docs.select(*group_columns())
        .distinct()
        .join(source_totals, ["lang", "source"], "left")
    )
    return groups.join(
        frequencies.groupBy("lang").agg(*lang_aggs), "lang", "left"
    ).fillna(0)


def _pairwise_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum the baseline and both corrections into a distance ``value`` per ``(lang, source, item)``."""
    other_sources = groups.selectExpr("lang", "source AS item", "floor AS other_floor")
    source_pairs = groups.join(other_sources, "lang").where("source < item")

    # A source's probabilities sum to about FIXED_POINT_SCALE, so there are fewer than 50,000 distinct values.
    histogram = shares.groupBy("lang", "source", "floor", "share").count()
    pair_histograms = histogram.join(other_sources, "lang").where("source != item")

    postings = shares.groupBy("lang", "term").agg(
        expr("collect_list(struct(source, share, floor)) AS postings")
    )
    shared_corrections = postings.drop("term").mapInArrow(
        _shared_term_corrections,
        "lang string, source string, item string, value bigint",
    )

    pair_key = ("lang", "source", "item")
    contributions = (
        source_pairs.selectExpr(
            *pair_key, "n_terms * abs(floor - other_floor) AS value"
        )
        .union(
            pair_histograms.selectExpr(
                *pair_key,
                "count * (abs(share - other_floor) - abs(floor - other_floor))",
            )
        )
        .union(shared_corrections)
    )
    by_pair = contributions.groupBy(
        "lang",
        least("source", "item").alias("a"),
        greatest("source", "item").alias("b"),
    )
    distances = by_pair.agg(expr("sum(value) AS value"))
    return distances.selectExpr(
        "lang", "stack(2, a, b, b, a) AS (source, item)", "value"
    )


def _shared_term_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield distance corrections for terms present in both sources, pre-aggregated by source pair.

    Iteration ``k`` pairs each posting with the one ``k`` positions later in the same posting list.
    """
    for batch in batches:
        term_ids = batch["postings"].value_parent_indices().to_numpy()
        sources, *numeric_columns = batch["postings"].flatten().flatten()
        share, floor = (column.to_numpy() for column in numeric_columns)
        langs = batch["lang"].take(term_ids)
        lang_ids, source_ids = (
            names.dictionary_encode().indices.to_numpy().astype(np.int64)
            for names in (langs, sources)
        )
        _, group_rows, group_ids = np.unique(
            lang_ids * len(term_ids) + source_ids,
            return_index=True,
            return_inverse=True,
        )

        list_ends = np.searchsorted(term_ids, term_ids, "right")
        a, offset = np.arange(len(term_ids)), 1
        while len(a := a[a + offset < list_ends[a]]):
            b = a + offset
            already_counted = (
                abs(share[a] - floor[b])
                + abs(floor[a] - share[b])
                - abs(floor[a] - floor[b])
            )
            pairs, pair_ids = distinct(group_ids[a] * len(group_rows) + group_ids[b])
            left_rows, right_rows = (
                group_rows[ids] for ids in np.divmod(pairs, len(group_rows))
            )
            key_columns = {
                "lang": langs.take(left_rows),
                "source": sources.take(left_rows),
                "item": sources.take(right_rows),
            }
            yield pa.record_batch(
                {
                    **key_columns,
                    "value": sum_by_group(
                        pair_ids, abs(share[a] - share[b]) - already_counted, len(pairs)
                    ),
                }
            )
            offset += 1


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return df.selectExpr(
        "lang", "source", f"'{part}' AS part", "item", "value", rank_expr
    )
