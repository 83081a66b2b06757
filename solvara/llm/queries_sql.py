"""DuckDB reference implementations for the parts of the corpus queries that can be expressed in SQL."""

_TEXTS_SUBQUERY = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

IDENTICAL_TEXT_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM {_TEXTS_SUBQUERY}
WINDOW copies AS (PARTITION BY text)
"""

TEXT_STATS = f"""
WITH split AS (
    SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM {_TEXTS_SUBQUERY}
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(8) AS shifts(shift)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
