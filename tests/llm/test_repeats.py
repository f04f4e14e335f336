from __future__ import annotations

import random
import re

import pytest

from payroute.llm.repeats import remove_repeats
from tests.llm import corpus
from tests.llm.corpus import create_texts_df, split_words
from tests.support import assert_same_rows


def make_repeat(start: int, length: int, source_doc_id: int, source_start: int) -> dict:
    return {
        "start": start,
        "length": length,
        "source_doc_id": source_doc_id,
        "source_start": source_start,
    }


def extend_match(
    words: list[str], start: int, source_words: list[str], source_start: int
) -> tuple[int, int]:
    first = start
    end = start
    shift = source_start - start
    while (
        min(first, first + shift) > 0
        and words[first - 1] == source_words[first + shift - 1]
    ):
        first -= 1
    while (
        end < len(words)
        and end + shift < len(source_words)
        and words[end] == source_words[end + shift]
    ):
        end += 1
    return first, end - first


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    first_seen, expected = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words, covered, repeats = split_words(text), set(), []
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            src_id, src_start, src_words = first_seen.setdefault(
                tuple(words[start : start + window]), (doc_id, start, words)
            )
            if src_id < doc_id:
                covered.update(range(start, start + window))
                if (
                    not repeats
                    or repeats[-1]["start"] + repeats[-1]["length"] < start + window
                ):
                    match_start, length = extend_match(
                        words, start, src_words, src_start
                    )
                    repeats = [
                        repeat for repeat in repeats if repeat["start"] < match_start
                    ]
                    repeats.append(
                        make_repeat(
                            match_start, length, src_id, src_start + match_start - start
                        )
                    )
        prefix, *tokens = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
        )
        deduped_text = prefix + "".join(
            token for pos, token in enumerate(tokens) if pos not in covered
        )
        expected.append(
            (doc_id, text and deduped_text, len(words), len(covered), repeats)
        )
    return expected


@pytest.mark.parametrize(
    ("window", "fan_out"),
    [(1, 8192), (2, 8192), (4, 8192), (13, 8192), (4, 5), (13, 12)],
)
def test_finds_repeats_of_any_length_and_alignment(spark, window, fan_out):
    rng = random.Random(window)
    source = [f"s{n}" for n in range(60)]
    texts = [
        " ".join(source),
        "x " * 40,
        "x " * 14 + "y",
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
    ]
    for n in range(150):
        start = rng.randrange(40)
        length = rng.choice([window - 1, window, window + 1, 20])
        unique_words = [f"{n}.{k}" for k in range(rng.randrange(9))]
        words = [
            *unique_words,
            *source[start : start + length],
            *rng.choices("ab", k=rng.choice([0, 40])),
            *unique_words,
        ]
        texts.append(
            rng.choice(["", "\n "])
            + "".join(word + rng.choice([" ", "\t", "\r\n"]) for word in words)[:-1]
        )
    rows = list(
        zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts, strict=True)
    )
    rows += [*rows[:20], *[rows[-1]] * 90, (None, texts[0])]
    docs = corpus.with_conflicting_columns(
        create_texts_df(spark, rows), "block", "address", "repeats"
    )
    result = remove_repeats(docs, window, block_bytes=1000, fan_out=fan_out)
    assert_same_rows(result, brute_force_repeats(rows, window))


def test_full_copy_is_single_repeat_despite_earlier_partial_matches(spark):
    words = [f"w{n}" for n in range(300)]
    parts = [words[39:52], words[:150], words[200:], words, ["own", *words, "end"]]
    rows = [(doc_id, " ".join(part)) for doc_id, part in enumerate(parts)]
    expected = brute_force_repeats(rows, 13)
    assert expected[-1] == (4, "own end", 302, 300, [make_repeat(1, 300, 3, 0)])
    assert_same_rows(remove_repeats(create_texts_df(spark, rows)), expected)


def test_hash_collisions_do_not_cause_false_removals(spark):
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(10_000)}" for _ in range(90)] for _ in range(60)]
    texts.append(["own", *texts[0], "end"])
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    # One bit per word gives only 32 possible window hashes, so nearly every match is a false positive.
    result = remove_repeats(create_texts_df(spark, rows), window=5, word_hash_bits=1)
    assert_same_rows(result, brute_force_repeats(rows, 5))


def test_window_matching_uses_original_text_and_is_case_sensitive(spark):
    rows = [
        (1, "a b c"),
        (2, "a b c d e"),
        (3, "c d e f"),
        (4, "A b c"),
        (5, "p q r p q r"),
    ]
    result = remove_repeats(create_texts_df(spark, rows), window=3).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result, [(1, "a b c"), (2, "d e"), (3, "f"), (4, "A b c"), (5, "p q r p q r")]
    )


def test_frequent_passage_is_kept_only_at_end_of_first_document(spark):
    passage = " ".join(f"p{n}" for n in range(60))
    long_prefix = " ".join(map(str, range(300_000)))
    rows = [
        (0, f"{long_prefix} {passage}"),
        *((n, f"own{n} {passage} end{n}") for n in range(1, 3000)),
    ]
    repeat = {"start": 1, "length": 60, "source_doc_id": 0, "source_start": 300_000}
    expected = [
        (*rows[0], 300_060, 0, []),
        *((n, f"own{n} end{n}", 62, 60, [repeat]) for n in range(1, 3000)),
    ]
    assert_same_rows(remove_repeats(create_texts_df(spark, rows)), expected)
