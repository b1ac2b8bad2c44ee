-- uses: similar_documents
WITH RECURSIVE reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, link.other_id FROM reached JOIN similar_documents AS link ON link.doc_id = reached.other_id
)
SELECT doc_id, coalesce(max(n_shingles), 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN similar_documents USING (doc_id, other_id) GROUP BY doc_id
