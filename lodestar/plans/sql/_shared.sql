-- Search collections and exact hits, over the raw tables and the stored gold documents:
-- gold_business and gold_review as built, business_docs and review_docs with one document
-- for each business and review.
vectors AS (
  SELECT document_id, any_value(embedding) AS embedding FROM doc_vectors
  WHERE embedding IS NOT NULL GROUP BY document_id
),
search_docs AS (
  SELECT b.document_id, 'business' AS document_type, 0 AS source, b.business_id, b.business_name, b.city,
         b.state, b.primary_category, b.business_rating AS rating, b.price_range,
         CAST(NULL AS VARCHAR) AS sentiment, CAST(NULL AS DATE) AS review_date,
         CAST(NULL AS VARCHAR) AS review_id, b.document_text, v.embedding
  FROM business_docs b JOIN vectors v USING (document_id)
  UNION ALL
  SELECT r.document_id, 'review', 1, r.business_id, r.business_name, r.city, r.state, r.primary_category,
         r.stars, NULL, r.sentiment, r.review_date, r.review_id, r.document_text, v.embedding
  FROM review_docs r JOIN vectors v USING (document_id)
),
routed AS (
  SELECT query_id, query_text, query_vector,
    coalesce(doc_type IN ('all', 'business'), false) AS searches_business,
    coalesce(doc_type IN ('all', 'review'), false) AS searches_review,
    CAST(coalesce(top_k, 5) AS INTEGER) AS k,
    CASE WHEN city IS NULL OR city = '' THEN NULL ELSE city END AS city_filter,
    CASE WHEN min_stars IS NULL OR min_stars = 0 THEN NULL ELSE min_stars END AS min_stars_filter,
    CASE WHEN sentiment IS NULL OR sentiment = '' THEN NULL ELSE sentiment END AS sentiment_filter,
    CASE WHEN business_id IS NULL OR business_id = '' THEN NULL ELSE business_id END AS business_filter
  FROM questions
),
exact_hits AS (
  SELECT q.query_id, d.*,
         round(list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(d.embedding AS DOUBLE[])), 6) AS score,
         row_number() OVER (PARTITION BY q.query_id
                            ORDER BY round(list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(d.embedding AS DOUBLE[])), 6) DESC,
                                     d.source, d.document_id) AS rank
  FROM routed q JOIN search_docs d ON
    ((d.source = 0 AND q.searches_business) OR (d.source = 1 AND q.searches_review))
    AND (q.city_filter IS NULL OR lower(d.city) = lower(q.city_filter))
    AND (q.min_stars_filter IS NULL OR d.rating >= q.min_stars_filter)
    AND (d.source = 0 OR q.sentiment_filter IS NULL OR lower(d.sentiment) = lower(q.sentiment_filter))
    AND (d.source = 0 OR q.business_filter IS NULL OR d.business_id = q.business_filter)
  QUALIFY rank <= q.k
)
