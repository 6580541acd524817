WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.weights, other.weights)::BIGINT AS score
    FROM vectors AS asked
    JOIN vectors AS other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
