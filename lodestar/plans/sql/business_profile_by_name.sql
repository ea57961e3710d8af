, counts AS (
  SELECT business_name, count(DISTINCT business_id) AS locations FROM gold_business
  WHERE business_name IS NOT NULL GROUP BY business_name
), first_row AS (
  SELECT * FROM gold_business WHERE business_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY business_name ORDER BY business_id) = 1
)
SELECT f.business_name, f.business_id, f.city, f.state, f.primary_category, f.business_rating, f.review_count,
       f.is_open, c.locations
FROM first_row f JOIN counts c USING (business_name)
