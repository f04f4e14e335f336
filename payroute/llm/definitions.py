"""Single-node DuckDB reference queries for the corpus jobs. The tests compare job output against them.

For jobs with a fitted component, the query covers only the columns that do not depend on it.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
repeated AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END),
reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.reached)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links, min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reachable r GROUP BY vec_id
"""

# DuckDB has no CRC-32, so this query also reads a ``holdout`` table with columns ``doc_id`` and ``held_out``.
UNIGRAM_SCORES_SQL = f"""
WITH lowered AS (
    SELECT doc_id, held_out, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN holdout USING (doc_id)),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT n FROM totals) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

QUALITY_SIGNALS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS passage
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(passage) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

ARCHIVED_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
    IF(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
    IF(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
kept AS (SELECT lang, term FROM uses GROUP BY lang, term HAVING count(DISTINCT row_no) >= 30),
groups AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, count(row_no)::HUGEINT AS n
    FROM groups JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY lang, source, term),
shares AS (SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counts),
lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 5) // sum(sum(n) + 5) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
pairs AS (SELECT lang, a.source, b.source AS item FROM groups a JOIN groups b USING (lang) WHERE a.source != b.source),
findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50
"""
