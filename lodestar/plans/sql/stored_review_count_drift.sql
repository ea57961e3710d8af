, c AS (SELECT business_id, count(DISTINCT review_id) AS counted FROM reviews GROUP BY business_id)
SELECT l.business_id, l.review_count AS stored, coalesce(c.counted, 0) AS counted,
       coalesce(c.counted, 0) - l.review_count AS drift
FROM (SELECT DISTINCT business_id, review_count FROM listings) l LEFT JOIN c USING (business_id)
