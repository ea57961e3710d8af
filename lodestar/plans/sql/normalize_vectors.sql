SELECT document_id, norm,
       CASE WHEN embedding IS NULL THEN NULL
            WHEN norm > 0 THEN CAST(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x / norm) AS FLOAT[])
            ELSE embedding END AS embedding
FROM (SELECT document_id, embedding,
             sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS norm FROM doc_vectors)
