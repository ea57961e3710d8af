SELECT query_id, rank, document_id, document_type, business_id, business_name, city, state, primary_category,
       rating, price_range, sentiment, review_date, score
FROM exact_hits
