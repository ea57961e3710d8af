SELECT business_id, count(*) AS total_reviews, avg(stars) AS avg_stars,
       count(*) FILTER (WHERE sentiment = 'positive') AS pos_cnt,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neu_cnt,
       count(*) FILTER (WHERE sentiment = 'negative') AS neg_cnt
FROM gold_review GROUP BY business_id
