SELECT document_id,
       CASE WHEN starts_with(document_id, 'doc_biz_') THEN 'business'
            WHEN starts_with(document_id, 'doc_rev_') THEN 'review' ELSE 'other' END AS collection,
       any_value(embedding) AS embedding, max(built_at) AS built_at
FROM doc_vectors GROUP BY document_id
