"""DuckDB reference implementations of the corpus queries, where they can be expressed in SQL."""

_WORDS_CTE = r"""
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS MATERIALIZED (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
)"""

REPEATED_WINDOW_REMOVAL = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS sequence
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *,
           size = 13 AND coalesce(doc_id > min(doc_id) OVER (PARTITION BY sequence), false) AS seen
    FROM windows
),
marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT texts.doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN marked USING (row_no)
GROUP BY row_no, texts.doc_id
"""

BASE_QUALITY_STATISTICS = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS sequence
    FROM words WINDOW own AS (PARTITION BY row_no ORDER BY place)
),
judged AS (
    SELECT *, count(sequence) OVER (PARTITION BY row_no, sequence) > 1 AS twice FROM windows
),
repeats AS (
    SELECT row_no FROM judged
    QUALIFY bool_or(twice) OVER (PARTITION BY row_no ORDER BY place ROWS 2 PRECEDING)
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           (SELECT count(*) FROM repeats WHERE repeats.row_no = texts.row_no) AS n_repeat_words
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined
"""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""
