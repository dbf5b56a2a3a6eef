"""DuckDB reference queries for the corpus jobs whose results can be reproduced exactly in SQL."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# Omits the record_id column.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
judged AS (
    SELECT *, first_value(page_id) OVER copies AS original,
        strlen(payload) >= 100 AND row_number() OVER copies > 1 AS is_revisit
    FROM payloads
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM judged
"""

# Covers only the base template columns of the licence report.
BASE_LICENSE_MATCHES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM split),
placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM numbered
),
labelled AS (
    SELECT row_no, place,
        concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS three,
        concat_ws(' ', three, lead(word, 3) OVER onward) AS four,
        CASE WHEN four = 'under the mit license' THEN 'mit'
            WHEN four = 'apache license version 2' THEN 'apache-2'
            WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM placed
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
),
mentions AS (
    SELECT row_no, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM labelled WHERE label IS NOT NULL GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM numbered LEFT JOIN mentions USING (row_no)
"""

SPELLING_VARIANTS_SQL = r"""
WITH RECURSIVE runs AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents
),
words AS MATERIALIZED (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
        count(*) AS n
    FROM runs WHERE length(run) >= 7 GROUP BY word HAVING n >= 2
),
gaps AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
deletions AS (SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM words)),
pairs AS (
    SELECT one.word, other.word AS near
    FROM gaps one JOIN gaps other USING (place, rest) WHERE one.word <> other.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
),
best AS (
    SELECT pairs.word, count(*) AS n_near, max(n) AS best_n,
        first(near ORDER BY n DESC, near) AS best_word
    FROM pairs JOIN words ON near = words.word GROUP BY pairs.word
),
forms AS MATERIALIZED (
    SELECT word, if(best_n >= 10 * n, best_word, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""
