SELECT query_id, rank, document_id, document_type,
       row_number() OVER (PARTITION BY query_id, document_type ORDER BY rank) AS type_rank
FROM exact_hits
