, current AS (
  SELECT review_id, business_id, CAST(date_trunc('month', date) AS DATE) AS month,
         CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars
  FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
months AS (
  SELECT business_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM current GROUP BY business_id
),
year_view AS (
  SELECT m.business_id, m.month, count(c.review_id) FILTER (WHERE c.month = m.month) AS reviews,
         avg(c.stars) FILTER (WHERE c.month = m.month) AS avg_stars,
         count(c.review_id) AS reviews_12m, avg(c.stars) AS avg_stars_12m
  FROM months m LEFT JOIN current c
    ON c.business_id = m.business_id AND c.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
  GROUP BY m.business_id, m.month
)
SELECT a.*, a.avg_stars_12m - b.avg_stars_12m AS change_12m
FROM year_view a LEFT JOIN year_view b
  ON b.business_id = a.business_id AND b.month = a.month - INTERVAL 12 MONTH
