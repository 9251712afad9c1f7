"""Reference implementations of selected jobs in plain DuckDB SQL, run against a `documents` view."""

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
       sha256(evened) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS evened FROM documents)
WINDOW equal AS (PARTITION BY evened)
"""

# Compares every pair of documents that share a shingle, so it is only suitable for small tables.
NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT doc_id, shingle, (len(bin(count(*))) + 1) // 2 AS weight, sum(weight) OVER (PARTITION BY doc_id) AS total
    FROM (
        SELECT doc_id,
               unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda i: words[i + 1:i + 5])) AS shingle
        FROM split
    )
    GROUP BY 1, 2
),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.total, b.total
    HAVING 5 * sum(least(a.weight, b.weight)) >= 4 * (a.total + b.total - sum(least(a.weight, b.weight)))
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, min(member) AS class_id, doc_id = class_id AS kept FROM reached GROUP BY doc_id
"""

LICENSE_NAMES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
labelled AS (
    SELECT doc_id, len(words) AS n_words, list_transform(words, lambda word, i:
        CASE WHEN word IN ('mit', 'apache') AND words[i + 1] = 'license' THEN word
             WHEN word = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license' THEN 'gpl' END) AS labels,
        list_filter(range(n_words), lambda i: labels[i + 1] IS NOT NULL) AS places
    FROM split
)
SELECT doc_id, n_words, len(places) AS n_base, list_min(places) AS first_word, list_max(places) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM labelled
"""

TEXT_STATISTICS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS start,
           unnest(list_transform(range(len(words) - 7), lambda i: words[i + 1:i + 8])) AS content
    FROM split
),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""
