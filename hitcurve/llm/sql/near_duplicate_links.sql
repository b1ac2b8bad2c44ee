-- uses: similar_documents
SELECT doc_id, coalesce(max(n_shingles), 0) AS n_shingles, coalesce(min(other_id) FILTER (same_set), doc_id) AS class_id,
    count(*) FILTER (other_id <> doc_id) AS n_links
FROM documents LEFT JOIN similar_documents USING (doc_id) GROUP BY doc_id
