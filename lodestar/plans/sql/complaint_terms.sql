, judged AS (
  SELECT review_id, business_id, text, NOT coalesce(stars >= 4 AND NOT isnan(stars), false) AS negative
  FROM (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)
  WHERE coalesce(stars, 0) <> 3
),
totals AS (
  SELECT business_id, count(*) FILTER (WHERE negative) AS c, count(*) FILTER (WHERE NOT negative) AS p
  FROM judged GROUP BY business_id
),
terms AS (
  SELECT DISTINCT review_id, business_id, negative,
         unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS term
  FROM judged
),
held AS (
  SELECT business_id, term, count(*) FILTER (WHERE negative) AS complaints,
         count(*) FILTER (WHERE NOT negative) AS praise
  FROM terms GROUP BY business_id, term
),
scored AS (
  SELECT business_id, term, complaints, praise,
         round((complaints + 1) / (c + 2) - (praise + 1) / (p + 2), 9) AS score
  FROM held JOIN totals USING (business_id) WHERE complaints > 0
)
SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, complaints DESC, term) AS rank
FROM scored QUALIFY rank <= 10
