WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
scored AS (
    SELECT queries.vec_id AS query_id, others.vec_id,
           list_sum(list_transform(queries.vector, lambda x, n: x * others.vector[n])) AS score
    FROM usable AS queries JOIN usable AS others ON len(queries.vector) = len(others.vector)
    WHERE queries.vec_id % 20 = 0 AND others.vec_id <> queries.vec_id)
SELECT query_id, (row_number() OVER nearest_first)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW nearest_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
