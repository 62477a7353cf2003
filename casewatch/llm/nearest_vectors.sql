WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asker.vec_id AS query_id, other.vec_id,
        CAST(list_inner_product(asker.vector, other.vector) AS BIGINT) AS score
    FROM vectors AS asker JOIN vectors AS other ON asker.vec_id != other.vec_id
    WHERE asker.vec_id % 50 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
