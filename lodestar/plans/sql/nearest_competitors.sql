, placed AS (
  SELECT l.business_id, l.name, l.is_open, CASE WHEN isnan(l.stars) THEN NULL ELSE l.stars END AS stars,
         lower(trim(l.city)) AS city, lower(trim(l.state)) AS state, CAST(v.embedding AS DOUBLE[]) AS e
  FROM (SELECT DISTINCT ON (business_id) * FROM listings) l
  JOIN vectors v ON v.document_id = 'doc_biz_' || l.business_id
  WHERE trim(l.city) <> '' AND trim(l.state) <> '' AND list_max(list_transform(v.embedding, lambda x: abs(x))) > 0
)
SELECT a.business_id, b.business_id AS competitor_id, b.name AS competitor_name, a.stars - b.stars AS rating_gap,
       round(list_cosine_similarity(a.e, b.e), 6) AS similarity,
       row_number() OVER (PARTITION BY a.business_id
                          ORDER BY round(list_cosine_similarity(a.e, b.e), 6) DESC, b.business_id) AS rank
FROM placed a JOIN placed b ON a.city = b.city AND a.state = b.state AND a.business_id <> b.business_id
WHERE b.is_open = 1 QUALIFY rank <= 5
