WITH asked AS (SELECT * FROM ({{validate_price_requests}}) WHERE is_valid)
SELECT request_id, service_type, base_price, surge AS surge_multiplier, final_price, pricing_tier,
       is_peak_hour = 1 AS is_peak_hour,
       if(is_peak_hour = 1 AND surge > 1.15, 'Peak hour — ' || trunc((surge - 1) * 100)::INT || '% surge',
          'Standard pricing') AS price_explanation
FROM ({{model_prices}})
