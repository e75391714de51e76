-- uses: lowered_words
-- Groups of documents linked by sharing 90% of their word triples, from all pairs that share one.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id,
            concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
        FROM (
            SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS i
            FROM lowered_words
        )
        WINDOW in_text AS (PARTITION BY doc_id ORDER BY i)
        QUALIFY i = 0 OR i + 3 <= n
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n + b.n - common)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
