, counts AS (
  SELECT 'business' AS document_type, length(coalesce(document_text, '')) AS n FROM gold_business
  UNION ALL SELECT 'review', length(coalesce(document_text, '')) FROM gold_review
)
SELECT document_type, count(*) AS documents,
       CAST(coalesce(sum(CASE WHEN n > 0 THEN 1 + ceil(greatest(n - 1000, 0) / 800.0) ELSE 0 END), 0) AS BIGINT) AS chunks,
       CAST(coalesce(sum(CASE WHEN n > 0 THEN 1 + ceil(greatest(n - 1000, 0) / 800.0) ELSE 0 END), 0) AS DOUBLE) / nullif(count(*), 0) AS chunks_per_document
FROM counts GROUP BY document_type
