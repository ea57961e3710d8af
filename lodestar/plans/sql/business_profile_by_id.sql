SELECT business_id, business_name, address, city, state, postal_code, primary_category, business_rating,
       review_count, price_range, is_open, hours, business_features
FROM business_docs WHERE business_id IN (SELECT business_id FROM owner_asks)
