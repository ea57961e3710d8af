SELECT query_id, searches_business, searches_review, k, city_filter, min_stars_filter, sentiment_filter,
       business_filter, (NOT searches_business AND NOT searches_review) OR k <= 0 AS no_hits
FROM routed
