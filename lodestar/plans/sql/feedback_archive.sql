SELECT business_id, rank, review_id, stars, sentiment, review_date, document_text FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_date DESC NULLS LAST, document_id, document_text) AS rank
  FROM gold_review) WHERE rank <= 100
