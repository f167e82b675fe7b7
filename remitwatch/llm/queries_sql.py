"""SQL equivalents for the corpus queries, where expressible: archive records, quality counts and source sizes."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages), owned AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER equals, page_id) END AS owner
    FROM payloads WINDOW equals AS (PARTITION BY payload)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN owner IS NULL THEN 'response' ELSE 'revisit' END AS record_type, owner AS refers_to
FROM owned
"""

QUALITY_COUNTS = rf"""
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_EXPR} AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest(list_transform(range(1, len(words) - 3), lambda n: array_to_string(words[n:n + 4], ' '))) AS phrase
    FROM cut
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM cut LEFT JOIN repeated USING (doc_id)
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS_EXPR}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM documents
"""
