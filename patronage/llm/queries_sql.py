"""DuckDB SQL reference implementations of some of the ``queries``. They assume that ids are unique in each table."""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(size - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 80 * (x.n_shingles + y.n_shingles - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

BENCHMARK_LEAKS_SQL = r"""
WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM benchmark
), shingles AS (
    SELECT DISTINCT item_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS start FROM items WHERE len(words) > 0)
), texts AS (
    SELECT doc_id, ' ' || array_to_string(regexp_extract_all(lower(text), '[\pL\pM\pN]+'), ' ') || ' ' AS text
    FROM documents
)
SELECT doc_id, item_id, CAST(count(*) AS INT) AS item_shingles,
       CAST(count(*) FILTER (contains(text, ' ' || shingle || ' ')) AS INT) AS shared,
       shared / item_shingles AS containment
FROM texts, shingles
GROUP BY doc_id, item_id
HAVING 100 * shared >= 80 * item_shingles
"""

SPELLING_VARIANTS_SQL = r"""
WITH RECURSIVE occurrences AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+'
    )) AS word
    FROM documents
), words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), deletions AS (
    SELECT word, n, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(word) + 1)) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other, b.n
    FROM deletions a JOIN deletions b ON a.rest = b.rest AND a.place = b.place AND a.word <> b.word
    UNION SELECT a.word, b.word, b.n FROM deletions a JOIN words b ON a.rest = b.word
    UNION SELECT b.word, a.word, a.n FROM deletions a JOIN words b ON a.rest = b.word
), judged AS MATERIALIZED (
    SELECT word, words.n, count(other) AS n_near,
           first(other ORDER BY near.n DESC, other) FILTER (near.n >= 10 * words.n) AS form,
           max(near.n) FILTER (near.n >= 10 * words.n) AS form_n
    FROM words LEFT JOIN near USING (word)
    GROUP BY word, words.n
), chains (word, reached, steps) AS (
    SELECT word, word, 0 FROM judged
    UNION ALL
    SELECT chains.word, form, steps + 1 FROM chains JOIN judged ON judged.word = reached WHERE form IS NOT NULL
)
SELECT word, form, root, n, n_near, form_n
FROM judged JOIN (SELECT word, arg_max(reached, steps) AS root FROM chains GROUP BY word) USING (word)
"""
