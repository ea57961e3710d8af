SELECT document_type, rank, document_id, business_name, document_text FROM (
  SELECT *, row_number() OVER (PARTITION BY document_type ORDER BY document_id) AS rank FROM (
    SELECT document_type, document_id, business_name, document_text FROM gold_business
    UNION ALL SELECT document_type, document_id, business_name, document_text FROM gold_review)
) WHERE rank <= 5
