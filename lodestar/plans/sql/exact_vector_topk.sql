SELECT query_id, rank, document_id, score FROM (
  SELECT q.query_id, v.document_id,
         round(list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])), 6) AS score,
         row_number() OVER (PARTITION BY q.query_id ORDER BY round(list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])), 6) DESC, v.document_id) AS rank,
         coalesce(q.top_k, 5) AS k
  FROM questions q, vectors v) WHERE rank <= k
