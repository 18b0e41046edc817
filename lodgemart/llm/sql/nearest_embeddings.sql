WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), queries AS (
    SELECT vec_id AS query_id, max(vector) AS asked FROM vectors WHERE vec_id % 50 = 0 GROUP BY vec_id
), scored AS (
    SELECT query_id, vec_id, list_dot_product(asked, vector)::BIGINT AS score
    FROM queries JOIN vectors ON vec_id <> query_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
