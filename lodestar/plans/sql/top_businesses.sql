SELECT row_number() OVER (ORDER BY review_count DESC NULLS LAST, business_id) AS rank,
       business_id, business_name, city, state, primary_category, review_count,
       business_name || ' (' || city || ', ' || state || ')' AS label
FROM gold_business ORDER BY review_count DESC NULLS LAST, business_id LIMIT 300
