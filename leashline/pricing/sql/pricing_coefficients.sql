{{holdout_fit}}
SELECT feature, coefficient, if(coefficient > 0, 'up', 'down') AS direction,
       row_number() OVER (ORDER BY coefficient DESC, feature)::INT AS position, intercept
FROM coefficients JOIN scaling USING (model, i) JOIN intercepts USING (model)
