WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle FROM words
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY position <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON one = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
