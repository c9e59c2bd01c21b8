SELECT user_id, row_number() OVER (ORDER BY total_walks DESC, user_id) AS position, total_walks,
       100.0 * total_walks / nullif(max(total_walks) OVER (), 0) AS pct_of_leader,
       position <= 3 AS is_top_three, coalesce(rating >= 4.8, false) AS is_top_rated,
       string_split(name, ' ')[1] AS first_name, substr(name, 1, 1) AS initial
FROM walkers
