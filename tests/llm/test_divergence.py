"""Test source divergence against a dense term-by-source reference, and the inverted index against naive counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payroute.llm import divergence, postings
from payroute.llm.divergence import FIXED_POINT_SCALE, source_divergence
from payroute.llm.postings import FREQUENCY_SCHEMA, term_frequencies
from payroute.runtime import StagedTable, create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows

DDL = "text string, lang string, source string"
ROWS = [(text, lang, source) for _, text, lang, source, _ in corpus.DOCS]
ROWS += [
    *ROWS[:9],
    ("12 + 3", "en", "no terms"),
    (None, "en", ""),
    ("one", "rare", "a"),
    ("two", "rare", "b"),
]
ROWS += [
    ("Zoo zoo_ZOO é É ￿ 🙂", "mixed", source) for source in ("￿", "🙂", "é", "z")
] + [("", "mixed", "")]


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def count_terms(rows: list[tuple], min_docs: int) -> dict[str, dict[str, Counter]]:
    """Count terms by language and source, keeping those in at least `min_docs` documents of that language."""
    doc_freq = Counter()
    counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, _ in rows:
        doc_freq.update((lang or "", term) for term in set(extract_terms(text)))
    for text, lang, source in rows:
        counts[lang or ""][source or ""].update(
            term
            for term in extract_terms(text)
            if doc_freq[lang or "", term] >= min_docs
        )
    return counts


def expected_divergence_rows(
    counts: dict[str, dict[str, Counter]], smoothing: int, top_terms: int
) -> list[tuple]:
    def compute_smoothed_probs(freqs: Counter, vocab: Counter) -> dict[str, int]:
        return {
            term: 1
            + FIXED_POINT_SCALE
            * (freqs[term] + smoothing)
            // (freqs.total() + smoothing * len(vocab))
            for term in vocab
        }

    def rank_descending(values: dict[str, int]) -> list[tuple]:
        sorted_entries = sorted(
            values.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(*entry, rank) for rank, entry in enumerate(sorted_entries, 1)]

    rows = []
    for lang, sources in counts.items():
        vocab = sum(sources.values(), Counter())
        q, p = compute_smoothed_probs(vocab, vocab), {
            source: compute_smoothed_probs(freqs, vocab)
            for source, freqs in sources.items()
        }
        for source, freqs in sources.items():
            distances = {
                other: sum(abs(p[source][t] - p[other][t]) for t in vocab)
                for other in p
                if other != source
            }
            excess = {
                term: p[source][term] - q[term]
                for term in freqs
                if p[source][term] > q[term]
            }
            rows += [
                (lang, source, "pair", *entry) for entry in rank_descending(distances)
            ]
            rows += [
                (lang, source, "term", *entry)
                for entry in rank_descending(excess)[:top_terms]
            ]
    return rows


def test_two_sources_match_hand_computed_divergence(spark):
    docs_df = create_small_dataframe(
        spark, [("a A a, b", "en", "x"), ("b", "en", "y")], DDL
    )
    # Smoothed probabilities of a and b: 4/6 and 2/6 in x, 1/3 and 2/3 in y, 4/7 and 3/7 across the language.
    expected = [("x", "pair", "y", 666_666_666), ("y", "pair", "x", 666_666_666)]
    expected += [
        ("x", "term", "a", 666_666_666 - 571_428_571),
        ("y", "term", "b", 666_666_666 - 428_571_428),
    ]
    assert_same_rows(
        source_divergence(docs_df, min_docs=1, smoothing=1),
        [("en", *row, 1) for row in expected],
    )


@pytest.mark.parametrize(
    ("min_docs", "limits"), [(1, {}), (4, {"block_bytes": 20_000, "fan_in": 4})]
)
def test_divergence_matches_dense_reference_on_edge_cases(spark, min_docs, limits):
    docs_df = corpus.with_conflicting_columns(
        create_small_dataframe(spark, ROWS, DDL), "term", "share", "run", "item"
    ).repartition(5)
    expected = expected_divergence_rows(
        count_terms(ROWS, min_docs), smoothing=5, top_terms=7
    )
    assert_same_rows(
        source_divergence(docs_df, min_docs, top_terms=7, **limits), expected
    )
    assert (("rare", "a", "pair", "b", 0, 1) in expected) == (min_docs > 1)


def test_probabilities_stay_exact_when_scaled_counts_exceed_64_bits(spark, monkeypatch):
    counts = {"x": Counter(a=10**15 + 1, b=7), "y": Counter(a=3, b=10**14, c=10**15)}
    rows = [
        ("en", s, t, n, counts["x"][t] + counts["y"][t])
        for s, freqs in counts.items()
        for t, n in freqs.items()
    ]
    monkeypatch.setattr(
        divergence,
        "term_frequencies",
        lambda *_: create_small_dataframe(spark, rows, FREQUENCY_SCHEMA),
    )
    docs_df = create_small_dataframe(spark, [("", "en", "x"), ("", "en", "y")], DDL)
    assert_same_rows(
        source_divergence(docs_df),
        expected_divergence_rows({"en": counts}, smoothing=5, top_terms=50),
    )


def test_merge_respects_fan_in_when_a_term_appears_in_every_run(spark, monkeypatch):
    def validate_and_merge(runs: pa.Table, merge=postings._heap_merged):
        assert len(runs) <= 3 and all(
            terms == sorted(set(terms)) for terms in runs["terms"].to_pylist()
        )
        return merge(runs)

    monkeypatch.setattr(postings, "_heap_merged", validate_and_merge)
    rows = [(f"the {'x' * (i % 23)} The", "en", f"s{i % 2}") for i in range(70)]
    docs_df = create_small_dataframe(spark, rows, DDL).repartition(4)
    counts = count_terms(rows, 1)["en"]
    totals = sum(counts.values(), Counter())
    expected = [
        ("en", source, term, n, totals[term])
        for source, freqs in counts.items()
        for term, n in freqs.items()
    ]
    assert_same_rows(term_frequencies(docs_df, block_bytes=1, fan_in=3), expected)


def test_handles_empty_input_and_documents_without_terms(spark):
    assert source_divergence(create_small_dataframe(spark, [], DDL)).collect() == []
    no_terms_df = create_small_dataframe(
        spark, [(None, None, None), ("7", None, "a")], DDL
    )
    assert_same_rows(
        source_divergence(no_terms_df),
        [("", "", "pair", "a", 0, 1), ("", "a", "pair", "", 0, 1)],
    )


def test_row_groups_are_smaller_than_a_run_when_one_task_writes_many_runs(
    spark, monkeypatch
):
    original_discard = StagedTable.discard
    row_group_sizes = []

    def measure_and_discard(table: StagedTable):
        for footer in map(pq.read_metadata, table.rows.inputFiles()):
            row_group_sizes.extend(
                footer.row_group(i).num_rows for i in range(footer.num_row_groups)
            )
        original_discard(table)

    monkeypatch.setattr(StagedTable, "discard", measure_and_discard)
    docs_df = create_small_dataframe(
        spark, [("a b c d e f g h", "en", "x")] * 16, DDL
    ).coalesce(1)
    assert_same_rows(
        term_frequencies(docs_df, block_bytes=1, fan_in=16),
        [("en", "x", t, 16, 16) for t in "abcdefgh"],
    )
    assert sum(row_group_sizes) > 16 and max(row_group_sizes) == 2
