-- The error of each fold under each penalty that a one-row table `penalties` lists as `alphas`.
WITH RECURSIVE design AS (
    SELECT {'alpha': alpha, 'fold': fold} AS model,
           * REPLACE (if(row_index < size - (5 - fold) * (size // 6), 'train', 'test') AS split)
    FROM (
        SELECT *, unnest((SELECT alphas FROM penalties))::DOUBLE AS alpha
        FROM (SELECT *, unnest(range(5))::INT AS fold FROM ({{pricing_rows}}))
    )
    WHERE row_index < size - (4 - fold) * (size // 6)
),
{{ridge_fit}}
SELECT alpha, fold, train_rows, count(*) AS test_rows, avg(abs(miss)) AS mae
FROM predictions
GROUP BY alpha, fold, train_rows
