"""Dynamic pricing: rule-based prices and the ridge surge model, including evaluation and scoring."""
