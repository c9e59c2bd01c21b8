SELECT * EXCLUDE (ping_rows)
FROM ({{table_counts}})
POSITIONAL JOIN ({{peak_comparison}})
POSITIONAL JOIN ({{weekday_vs_weekend}})
POSITIONAL JOIN ({{revenue_totals}})
POSITIONAL JOIN ({{review_summary}})
