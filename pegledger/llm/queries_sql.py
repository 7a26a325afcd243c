"""DuckDB reference queries for the corpus report columns that have an exact definition."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

QUALITY_MEASURES = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
            [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    word AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    triple AS (
        SELECT doc_id, place,
            word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS words
        FROM word WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (
        SELECT doc_id, place FROM triple WHERE words IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)"""

LICENSE_MENTIONS = rf"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    word AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
        FROM split),
    mention AS (
        SELECT doc_id, place,
            CASE word || ' ' || lead(word) OVER text
                WHEN 'mit license' THEN 'mit'
                WHEN 'apache license' THEN 'apache'
                WHEN 'general public' THEN if(lead(word, 2) OVER text = 'license', 'gpl', NULL)
            END AS label
        FROM word WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY label IS NOT NULL)
    SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word,
        max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN mention USING (doc_id)
    GROUP BY doc_id, n_words"""

SOURCE_SIZES = f"""
    SELECT doc_id, size, sum(size) OVER (PARTITION BY source) AS source_size
    FROM (SELECT doc_id, source, len({_WORDS}) AS size FROM documents)"""
