SELECT query_id, rank, document_id, business_id, business_name, city, state, primary_category,
       business_rating, price_range, score FROM (
  SELECT q.query_id, d.document_id, d.business_id, d.business_name, d.city, d.state, d.primary_category,
         d.rating AS business_rating, d.price_range,
         round(list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(d.embedding AS DOUBLE[])), 6) AS score,
         row_number() OVER (PARTITION BY q.query_id ORDER BY round(list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(d.embedding AS DOUBLE[])), 6) DESC, d.document_id) AS rank,
         q.k
  FROM routed q JOIN search_docs d ON d.source = 0
    AND (q.city_filter IS NULL OR lower(d.city) = lower(q.city_filter))
    AND (q.min_stars_filter IS NULL OR d.rating >= q.min_stars_filter)
) WHERE rank <= k
