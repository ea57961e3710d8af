, counts AS (
  SELECT review_id, count(DISTINCT ingested_at) AS versions, count(*) AS copies FROM reviews GROUP BY review_id
), newest AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)
SELECT n.review_id, n.business_id, n.user_id, n.date, n.stars, n.text, n.ingested_at, c.versions, c.copies
FROM newest n JOIN counts c USING (review_id)
