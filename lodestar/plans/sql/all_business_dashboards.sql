, k AS (
  SELECT business_id, count(*) AS total_reviews, avg(stars) AS avg_stars,
         count(*) FILTER (WHERE sentiment = 'positive') AS pos_cnt,
         count(*) FILTER (WHERE sentiment = 'negative') AS neg_cnt
  FROM gold_review GROUP BY business_id
), ranked AS (
  SELECT business_id, sentiment, stars, review_date, document_text,
         row_number() OVER (PARTITION BY business_id, sentiment ORDER BY review_date DESC NULLS LAST, document_id, document_text) AS rank
  FROM gold_review WHERE sentiment IN ('positive', 'negative')
), feeds AS (
  SELECT business_id,
    list(struct_pack(stars := stars, review_date := review_date, document_text := document_text) ORDER BY rank)
      FILTER (WHERE sentiment = 'positive') AS praise,
    list(struct_pack(stars := stars, review_date := review_date, document_text := document_text) ORDER BY rank)
      FILTER (WHERE sentiment = 'negative') AS complaints
  FROM ranked WHERE rank <= 6 GROUP BY business_id
)
SELECT i.business_id, coalesce(k.total_reviews, 0) AS total_reviews, coalesce(k.avg_stars, 0.0) AS avg_stars,
       coalesce(k.pos_cnt / nullif(k.total_reviews, 0) * 100, 0.0) AS pos_pct,
       coalesce(k.neg_cnt / nullif(k.total_reviews, 0) * 100, 0.0) AS neg_pct,
       coalesce(f.praise, []) AS praise, coalesce(f.complaints, []) AS complaints,
       CAST(least(coalesce(k.total_reviews, 0), 100) AS INTEGER) AS archive_size
FROM (SELECT DISTINCT business_id FROM listings) i
LEFT JOIN k USING (business_id) LEFT JOIN feeds f USING (business_id)
