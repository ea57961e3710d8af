, n AS (
  SELECT *, length(document_text) AS len FROM gold_business WHERE length(coalesce(document_text, '')) > 0
)
SELECT document_id || '_' || CAST(i AS VARCHAR) AS chunk_id, document_id, CAST(i AS INTEGER) AS chunk_number,
       business_name, city, state, primary_category, business_rating,
       substring(document_text, i * 800 + 1, 1000) AS chunk_text, 'business' AS document_type
FROM n, range(0, CAST(1 + ceil(greatest(len - 1000, 0) / 800.0) AS BIGINT)) AS t(i)
