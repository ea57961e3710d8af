, named AS (SELECT * FROM gold_review WHERE business_name IS NOT NULL),
k AS (
  SELECT business_name, count(*) AS total_reviews, avg(stars) AS avg_stars,
         count(*) FILTER (WHERE sentiment = 'positive') AS pos_cnt,
         count(*) FILTER (WHERE sentiment = 'neutral') AS neu_cnt,
         count(*) FILTER (WHERE sentiment = 'negative') AS neg_cnt
  FROM named GROUP BY business_name
), ranked AS (
  SELECT business_name, sentiment, stars, review_date, document_text,
         row_number() OVER (PARTITION BY business_name, sentiment ORDER BY review_date DESC NULLS LAST, document_id, document_text) AS rank
  FROM named WHERE sentiment IN ('positive', 'negative')
), feeds AS (
  SELECT business_name,
    list(struct_pack(stars := stars, review_date := review_date, document_text := document_text) ORDER BY rank)
      FILTER (WHERE sentiment = 'positive') AS praise,
    list(struct_pack(stars := stars, review_date := review_date, document_text := document_text) ORDER BY rank)
      FILTER (WHERE sentiment = 'negative') AS complaints
  FROM ranked WHERE rank <= 6 GROUP BY business_name
)
SELECT k.business_name, k.total_reviews, coalesce(k.avg_stars, 0.0) AS avg_stars, k.pos_cnt, k.neu_cnt, k.neg_cnt,
       coalesce(k.pos_cnt / nullif(k.total_reviews, 0) * 100, 0.0) AS pos_pct,
       coalesce(k.neg_cnt / nullif(k.total_reviews, 0) * 100, 0.0) AS neg_pct,
       coalesce(f.praise, []) AS praise, coalesce(f.complaints, []) AS complaints
FROM k LEFT JOIN feeds f USING (business_name)
