, k AS (
  SELECT business_id, count(*) AS total_reviews, avg(stars) AS avg_stars,
         count(*) FILTER (WHERE sentiment = 'positive') AS pos_cnt,
         count(*) FILTER (WHERE sentiment = 'negative') AS neg_cnt
  FROM gold_review GROUP BY business_id
)
SELECT i.business_id, coalesce(k.total_reviews, 0) AS total_reviews, coalesce(k.avg_stars, 0.0) AS avg_stars,
       coalesce(k.pos_cnt, 0) AS pos_cnt, coalesce(k.neg_cnt, 0) AS neg_cnt,
       coalesce(k.pos_cnt / nullif(k.total_reviews, 0) * 100, 0.0) AS pos_pct,
       coalesce(k.neg_cnt / nullif(k.total_reviews, 0) * 100, 0.0) AS neg_pct
FROM (SELECT DISTINCT business_id FROM listings) i LEFT JOIN k USING (business_id)
