, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY query_id, document_type ORDER BY rank) AS type_rank,
         concat_ws(', ', nullif(city, ''), nullif(state, '')) AS place,
         regexp_replace(coalesce(document_text, ''), '^\s+|\s+$', '', 'g') AS body
  FROM exact_hits
), blocks AS (
  SELECT query_id, rank,
    CASE WHEN document_type = 'review' THEN
      'REVIEW ' || type_rank || chr(10) || 'Business: ' || coalesce(business_name, 'Unknown Business') || chr(10)
      || 'City: ' || place || chr(10) || 'Rating: ' || coalesce(CAST(rating AS VARCHAR), 'N/A') || '/5' || chr(10)
      || 'Sentiment: ' || coalesce(upper(left(sentiment, 1)) || lower(substr(sentiment, 2)), 'N/A') || chr(10)
      || 'Date: ' || coalesce(strftime(review_date, '%Y-%m-%d'), 'N/A') || chr(10) || chr(10) || 'Review:' || chr(10) || body
    ELSE
      'BUSINESS PROFILE ' || type_rank || chr(10) || 'Name: ' || coalesce(business_name, 'Unknown Business') || chr(10)
      || 'Category: ' || coalesce(primary_category, 'N/A') || chr(10) || 'Location: ' || place || chr(10)
      || 'Rating: ' || coalesce(CAST(rating AS VARCHAR), 'N/A') || '/5' || chr(10)
      || 'Price Range: ' || coalesce(price_range, 'N/A') || chr(10) || chr(10) || 'Description:' || chr(10) || body
    END AS block
  FROM numbered
), agg AS (
  SELECT query_id, CAST(count(*) AS INTEGER) AS hits,
         string_agg(block, chr(10) || chr(10) || repeat('─', 60) || chr(10) || chr(10) ORDER BY rank) AS context
  FROM blocks GROUP BY query_id
)
SELECT q.query_id, coalesce(a.hits, 0) AS hits,
       coalesce(a.context, 'No relevant information was found for this query.') AS context
FROM questions q LEFT JOIN agg a USING (query_id)
