-- uses: document_shingles
SELECT one.doc_id, other.doc_id AS other_id, one.n_shingles,
    count(*) = one.n_shingles AND count(*) = other.n_shingles AS same_set
FROM document_shingles AS one JOIN document_shingles AS other USING (shingle)
GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
