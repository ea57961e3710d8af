SELECT business_name, rank, review_id, business_id, stars, sentiment, review_date, document_text FROM (
  SELECT *, row_number() OVER (PARTITION BY business_name ORDER BY review_date DESC NULLS LAST, document_id, document_text) AS rank
  FROM gold_review WHERE business_name IS NOT NULL) WHERE rank <= 100
