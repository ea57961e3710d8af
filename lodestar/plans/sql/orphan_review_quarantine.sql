SELECT review_id, business_id, ingested_at FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM listings)
