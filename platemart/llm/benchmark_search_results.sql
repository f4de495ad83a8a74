-- Every item scored against every document that shares a term with it.
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, row_number() OVER () AS row_no, text FROM documents
    UNION ALL SELECT false, item_id, 0, text FROM benchmark
), counts AS (
    SELECT is_document, id, row_no, term, count(*) AS tf
    FROM (SELECT *, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, row_no, term, tf, count(DISTINCT row_no) OVER () AS n_documents,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
           100 - 50 + (50 * sum(tf) OVER (PARTITION BY row_no) * n_documents) // sum(tf) OVER () AS m
    FROM counts WHERE is_document
), scores AS (
    SELECT item_id, doc_id, row_no, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM postings JOIN (SELECT id AS item_id, term FROM counts WHERE NOT is_document) USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
