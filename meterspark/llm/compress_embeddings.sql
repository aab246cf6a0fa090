WITH RECURSIVE kept AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector,
        len(embedding) // 16 AS width, row_number() OVER (ORDER BY vec_id) - 1 AS entry
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), parts AS (
    SELECT vec_id, entry, part, vector[part * width + 1 : (part + 1) * width] AS point FROM kept, range(16) p(part)
), books AS (
    SELECT 0 AS turn, part, entry, point AS centre FROM parts WHERE entry < 64
    UNION ALL
    SELECT turn + 1, part, entry, if(points IS NULL, centre, list_transform(range(1, len(centre) + 1),
        lambda i: floor(list_sum(list_transform(points, lambda p: p[i])) / len(points))::BIGINT))
    FROM (
        SELECT turn, part, entry, centre, list(point) FILTER (is_nearest) AS points
        FROM (
            SELECT turn, part, books.entry, centre, point, 1 = row_number() OVER (
                PARTITION BY vec_id, part ORDER BY list_distance(point, centre), books.entry) AS is_nearest
            FROM books JOIN parts USING (part) WHERE turn < 2)
        GROUP BY ALL)
), assigned AS (
    SELECT vec_id, part, books.entry, round(list_distance(point, centre) ** 2)::BIGINT AS distance
    FROM books JOIN parts USING (part) WHERE turn = 2
    QUALIFY 1 = row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, books.entry)
), coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM assigned GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM books WHERE turn = 2)
        AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
