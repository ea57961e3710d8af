SELECT (SELECT count(*) FROM listings) AS business_documents,
       (SELECT count(*) FROM gold_review) AS review_documents,
       (SELECT count(DISTINCT business_id) FROM listings) AS businesses,
       (SELECT count(DISTINCT business_id) FROM listings WHERE business_id IN (SELECT business_id FROM reviews)) AS businesses_with_reviews,
       (SELECT count(*) FROM reviews WHERE business_id NOT IN (SELECT business_id FROM listings)) AS orphan_reviews,
       (SELECT count(*) FROM reviews) / nullif((SELECT count(DISTINCT business_id) FROM listings), 0) AS reviews_per_business
