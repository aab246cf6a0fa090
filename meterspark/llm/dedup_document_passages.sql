WITH bytes AS (
    SELECT doc_id, unnest(range(octet_length(data))) AS place,
        unnest(list_transform(range(octet_length(data)), lambda i: data[i + 1 : i + 50])) AS ahead
    FROM (SELECT doc_id, encode(text) AS data FROM documents)
), judged AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS byte,
        octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats
    FROM bytes
), covered AS (
    SELECT doc_id, place, byte, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
