SELECT request_id, is_valid, surge_multiplier, final_price, pricing_tier
FROM ({{validate_price_requests}}) LEFT JOIN ({{score_price}}) USING (request_id)
