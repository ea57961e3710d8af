SELECT business_id, reason IS NULL AS valid, reason FROM (
  SELECT business_id, CASE
    WHEN business_id IS NULL OR business_id = '' THEN 'missing_id'
    WHEN is_open IS NULL OR is_open NOT IN (0, 1) THEN 'bad_is_open'
    WHEN coalesce(isfinite(stars), false) AND (stars < 1 OR stars > 5) THEN 'bad_stars'
    WHEN coalesce(latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180, false) THEN 'bad_coordinates'
  END AS reason FROM listings)
