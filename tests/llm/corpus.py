"""Small test corpora. All texts, addresses and numbers are synthetic, and malformed values are intentional."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from payroute.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from payroute.runtime import create_small_dataframe

TABLES = (DOCUMENTS, LABELS, PAGES, EMBEDDINGS, CONVERSATIONS)

SYLLABLES = {
    "en": "th e ing wh at ly sh ou er".split(),
    "de": "sch ung ei keit ö ü pf ch ver".split(),
    "fr": "eau é oi que ment è aux ç le".split(),
    "ru": "ст ов ни ка ре ло ж ый по".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\n\v\f\r ", "42 + 7", "one", "Two Words"]
EDGE_CASE_TEXTS += ["a\xa0b\N{EM SPACE}c\x1fd\x85e \x00", "ÉCOLE İ ß 🙂 中文"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES["en"]
) -> str:
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3])))
        for _ in range(n_words)
    )
    return (
        "".join(word + rng.choice([" "] * 20 + [", ", ".\n", "  "]) for word in words)
        .capitalize()
        .strip()
    )


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one with a dot in its name."""
    return df.withColumns({name: lit("other") for name in (*names, "a.b")})


def documents(n: int, seed: int = 1) -> list[tuple]:
    """Generate documents in four languages, skewed so that one source holds about half the rows.

    Includes duplicates, shared passages, one very long text and the edge-case texts.
    """
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        lang = rng.choice(list(SYLLABLES))
        text = random_text(rng, rng.choice([20, 60, 90, 300, 900]), SYLLABLES[lang])
        if rows and rng.random() < 0.25:
            base_text, lang, _ = rng.choice(rows)
            text = f"{random_text(rng, rng.choice([0, 1, 80]), SYLLABLES[lang])} {base_text}".strip()
        rows.append(
            (text, lang, rng.choice(["web"] * 4 + ["news", "news", "books", None]))
        )
    rows = [
        (text, lang if rng.random() < 0.9 else None, source)
        for text, lang, source in rows
    ]
    rows += [
        (random_text(rng, 70_000), "en", "web"),
        *((text, None, "web") for text in EDGE_CASE_TEXTS),
    ]
    ids = rng.sample(range(-50, 3 * len(rows)), len(rows))
    return [
        (doc_id * 10**9, text, *rest, text and len(text) or None)
        for doc_id, (text, *rest) in zip(ids, rows)
    ]


def pages(n: int, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    payloads = [
        None,
        "",
        "é" * 500,
        "é" * 499 + "e",
        "\r\n\r\nWARC/1.1\r\n" * 100,
        random_text(rng, 60_000),
    ]
    payloads += [random_text(rng, rng.choice([5, 300])) for _ in range(n // 3)]
    urls = [
        None,
        "",
        "no url",
        "http://a.example/x\r\nWARC-Type: revisit",
        "http://bücher.example/ä",
    ]
    urls += [
        f"https://{rng.choice('abc')}.example/{rng.randrange(9)}" for _ in range(20)
    ]
    urls += ["http://hot.example/"] * 12
    return [
        (page_id, rng.choice(urls), rng.choice(payloads))
        for page_id in rng.sample(range(-9, 5 * n), n)
    ]


def embeddings(n: int, seed: int = 1, dimension: int = 24) -> list[tuple]:
    """Generate clustered embeddings with cosine similarities above and below 0.98.

    One cluster holds about a third of the rows. Includes edge-case vectors that cannot match any other.
    """
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((n // 6, dimension))
    clusters = rng.integers(len(centroids), size=n) * (rng.random(n) > 1 / 3)
    noise = rng.standard_normal((n, dimension)) * rng.choice(
        [0, 0.05, 0.13, 0.16], (n, 1)
    )
    rows = [
        (vector, int(cluster % 2))
        for vector, cluster in zip((centroids[clusters] + noise).tolist(), clusters)
    ]
    nan, inf = float("nan"), float("inf")
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 2.0],
        [3.0],
    ]
    rows += [(vector, 0) for vector in edge_case_vectors] * 2
    rows += [
        (rows[0][0], None),
        (rows[0][0], None),
        (rows[0][0], 7),
        ([2.0, 4.1], 0),
        ([0.5], 0),
        ([-0.5], 0),
    ]
    return [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)), rows)
    ]


def conversations(n: int, seed: int = 1) -> list[tuple]:
    """Generate conversations with shared prefixes, about a third of which duplicate a single conversation.

    Includes nulls, duplicate rows and one very long message.
    """
    rng = random.Random(seed)
    messages = [
        (role, text)
        for role in ("user", "", None)
        for text in (None, "", "ok", "ÉCOLE 🙂")
    ]
    messages += [("a", "bc"), ("ab", "c"), ("user", random_text(rng, 20_000))]
    chats = [rng.choices(messages, k=6)]
    for _ in range(n - 1):
        branched_chat = rng.choice(chats)[: rng.randrange(9)] + rng.choices(
            messages, k=rng.randrange(4)
        )
        chats.append(chats[0] if rng.random() < 1 / 3 else branched_chat)
    rows = []
    for conv_id, chat in zip(rng.sample(range(-n, 3 * n), n), chats, strict=True):
        rows += [
            (conv_id, turn, *message)
            for turn, message in zip([rng.choice([None, -7]), *range(2, 99, 3)], chat)
        ]
    rows += rows[::50]
    return rng.sample(rows, len(rows))


def write_tables(
    spark: SparkSession, output_dir: Path, **rows_by_table: Sequence[Sequence]
) -> str:
    """Write all corpus tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table in TABLES:
        df = create_small_dataframe(spark, rows_by_table.get(table.name, []), table.ddl)
        df.coalesce(2).write.parquet(str(output_dir / table.file_name))
    return str(output_dir)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, table.file_name)
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        for name, arrow_table in extra_tables.items():
            conn.register(name, arrow_table)
        return conn.sql(sql).to_arrow_table()


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


DOCS = documents(240)
