-- The start of a statement: the published model, fitted on the earlier 80% of the pricing rows.
WITH RECURSIVE design AS (SELECT 0 AS model, 1.0 AS alpha, * FROM ({{pricing_rows}})),
{{ridge_fit}}
