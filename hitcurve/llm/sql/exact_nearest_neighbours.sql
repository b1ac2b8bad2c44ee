WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
        AND len(list_filter(embedding, lambda value: value <> 0)) > 0
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector) AS score
    FROM usable AS asking JOIN usable AS other ON len(asking.vector) = len(other.vector)
    WHERE asking.vec_id % 20 = 0 AND asking.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
