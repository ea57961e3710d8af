SELECT query_id, rank, coalesce(business_name, 'Unknown Business') AS business_name,
       concat_ws(', ', nullif(city, ''), nullif(state, '')) AS place,
       coalesce(rating, 0.0) AS rating,
       CASE WHEN document_type = 'review' THEN sentiment END AS sentiment, score,
       substring(replace(document_text, chr(10), ' '), 1, 300) || '...' AS excerpt
FROM exact_hits
