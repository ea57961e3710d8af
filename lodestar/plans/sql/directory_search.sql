, terms AS (
  SELECT term_id, regexp_replace(term, '^\s+|\s+$', '', 'g') AS t FROM search_terms
), pats AS (
  SELECT term_id, t = '' AS blank, '%' || lower(t) || '%' AS pattern FROM terms
)
SELECT term_id, rank, business_id, business_name, city, state, primary_category, review_count, label FROM (
  SELECT p.term_id, b.business_id, b.business_name, b.city, b.state, b.primary_category, b.review_count,
         b.business_name || ' (' || b.city || ', ' || b.state || ')' AS label,
         row_number() OVER (PARTITION BY p.term_id ORDER BY b.review_count DESC NULLS LAST, b.business_id) AS rank
  FROM pats p JOIN gold_business b ON p.blank
    OR coalesce(lower(b.business_name) LIKE p.pattern, false)
    OR coalesce(lower(b.city) LIKE p.pattern, false)
    OR coalesce(lower(b.primary_category) LIKE p.pattern, false)
) WHERE rank <= 300
