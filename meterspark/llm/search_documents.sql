WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), terms AS (
    SELECT kind, id, term, count(*) AS tf
    FROM (
        SELECT kind, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
), held AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE kind = 'document'
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM held
), scored AS (
    SELECT item.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2)::DOUBLE / (2 * df + 1)))::BIGINT
        * (1000000000 * held.tf // (1000 * held.tf + 8 * (10 + 90 * n * n_documents // n_terms))))::BIGINT AS score
    FROM terms item JOIN held USING (term), corpus WHERE item.kind = 'item' GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
