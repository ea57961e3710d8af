, cand AS (
  SELECT q.query_id, q.k, q.city_filter, q.min_stars_filter, q.sentiment_filter, q.business_filter,
         d.document_id, d.document_type, d.source, d.business_id, d.business_name, d.city, d.state,
         d.primary_category, d.rating, d.price_range, d.sentiment, d.review_date,
         round(list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(d.embedding AS DOUBLE[])), 6) AS score
  FROM routed q JOIN search_docs d
    ON ((d.source = 0 AND q.searches_business) OR (d.source = 1 AND q.searches_review))
  WHERE q.k > 0
  QUALIFY row_number() OVER (PARTITION BY q.query_id, d.source ORDER BY score DESC, d.document_id)
          <= CASE WHEN d.source = 0 THEN 3 * q.k WHEN q.business_filter IS NOT NULL THEN 500 * q.k ELSE 10 * q.k END
), hits AS (
  SELECT * FROM cand
  WHERE (city_filter IS NULL OR coalesce(lower(city) = lower(city_filter), false))
    AND (min_stars_filter IS NULL OR coalesce(rating >= min_stars_filter, false))
    AND (source = 0 OR sentiment_filter IS NULL OR coalesce(lower(sentiment) = lower(sentiment_filter), false))
    AND (source = 0 OR business_filter IS NULL OR coalesce(business_id = business_filter, false))
), counts AS (
  SELECT query_id, count(*) AS n FROM hits GROUP BY query_id
), short AS (
  SELECT q.query_id, q.k, q.min_stars_filter, q.sentiment_filter, q.business_filter, q.k - coalesce(c.n, 0) AS need
  FROM routed q LEFT JOIN counts c USING (query_id)
  WHERE q.searches_review AND q.business_filter IS NOT NULL AND q.k > 0 AND q.k - coalesce(c.n, 0) > 0
), backfill AS (
  SELECT s.query_id, d.document_id, d.document_type, d.business_id, d.business_name, d.city, d.state,
         d.primary_category, d.rating, d.price_range, d.sentiment, d.review_date
  FROM short s JOIN search_docs d ON d.source = 1 AND d.business_id = s.business_filter
    AND (s.min_stars_filter IS NULL OR coalesce(d.rating >= s.min_stars_filter, false))
    AND (s.sentiment_filter IS NULL OR coalesce(lower(d.sentiment) = lower(s.sentiment_filter), false))
  WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.query_id = s.query_id AND h.document_id = d.document_id)
  QUALIFY row_number() OVER (PARTITION BY s.query_id ORDER BY d.document_id) <= s.need
), merged AS (
  SELECT query_id, document_id, document_type, business_id, business_name, city, state, primary_category,
         rating, price_range, sentiment, review_date, score, source AS ord, false AS is_backfill FROM hits
  UNION ALL
  SELECT query_id, document_id, document_type, business_id, business_name, city, state, primary_category,
         rating, price_range, sentiment, review_date, 0.5, 2, true FROM backfill
)
SELECT m.query_id, m.rank, m.document_id, m.document_type, m.business_id, m.business_name, m.city, m.state,
       m.primary_category, m.rating, m.price_range, m.sentiment, m.review_date, m.score, m.is_backfill
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, ord, document_id) AS rank FROM merged) m
JOIN routed q USING (query_id) WHERE m.rank <= q.k
