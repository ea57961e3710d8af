SELECT review_id, ingested_at, reason IS NULL AS valid, reason FROM (
  SELECT review_id, ingested_at, CASE
    WHEN review_id IS NULL OR review_id = '' OR business_id IS NULL OR business_id = '' THEN 'missing_id'
    WHEN coalesce(isfinite(stars), false) AND (stars < 1 OR stars > 5) THEN 'bad_stars'
    WHEN date > CAST(timezone('UTC', ingested_at) AS DATE) THEN 'future_date'
  END AS reason FROM reviews)
