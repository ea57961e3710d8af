, v AS (
  SELECT CASE WHEN starts_with(document_id, 'doc_biz_') THEN 'business'
              WHEN starts_with(document_id, 'doc_rev_') THEN 'review' ELSE 'other' END AS collection,
         document_id, embedding, len(embedding) AS dim,
         sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS norm
  FROM doc_vectors
)
SELECT collection, count(*) AS row_count, count(DISTINCT document_id) AS distinct_documents,
       count(*) FILTER (WHERE embedding IS NULL) AS null_vectors,
       CAST(min(dim) AS INTEGER) AS min_dimension, CAST(max(dim) AS INTEGER) AS max_dimension,
       min(norm) AS min_norm, max(norm) AS max_norm,
       count(*) FILTER (WHERE embedding IS NOT NULL AND abs(norm - 1) > 0.001) AS non_unit,
       count(*) FILTER (WHERE embedding IS NOT NULL AND norm = 0) AS zero_vectors
FROM v GROUP BY collection
