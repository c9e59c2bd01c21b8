"""Business constants for the marketplace."""

# Booking statuses. Comparisons are case- and whitespace-sensitive.
COMPLETED = "completed"
CANCELLED = "cancelled"
NO_SHOW = "no_show"
STATUSES = (COMPLETED, CANCELLED, NO_SHOW)

# Default services for datasets without a catalog: type, base price, duration in minutes and display name.
STANDARD_SERVICES = (
    ("walk_30", 16.0, 30, "30-min Walk"),
    ("walk_60", 24.0, 60, "60-min Walk"),
    ("drop_in", 14.0, 20, "Drop-in"),
    ("overnight", 55.0, 720, "Overnight"),
)

# Weekly operating schedule. Days run from Monday (0) to Sunday (6).
OPERATING_HOURS = range(6, 21)
MORNING_PEAK = (7, 8, 9)
EVENING_PEAK = (17, 18, 19)
DAYS = range(7)
WEEKEND = (5, 6)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Minimum and maximum surge multiplier a client can be charged.
MIN_SURGE = 0.85
MAX_SURGE = 1.35

# Lower bounds of the price tiers and demand levels.
HIGH_TIER_THRESHOLD = 1.25
MEDIUM_TIER_THRESHOLD = 1.10
HIGH_DEMAND_THRESHOLD = 2.5
MEDIUM_DEMAND_THRESHOLD = 1.5

# Peak-hour surge above this threshold is shown in the client's price explanation.
SURGE_EXPLANATION_THRESHOLD = 1.15

# Fallback priors for an hour and day of week with no history.
FALLBACK_DEMAND_PRIOR = 0.85
FALLBACK_SURGE_PRIOR = 1.18

# Defaults for fields omitted from a request or a weekly grid.
DEFAULT_YEAR = 2025
DEFAULT_MONTH = 4
DEFAULT_SERVICE = "walk_30"
DEFAULT_ZIP_DEMAND = 1

# Star rating range, low-rating warning threshold and top-rated badge threshold.
MIN_STARS = 1
MAX_STARS = 5
LOW_RATING_THRESHOLD = 4.5
TOP_RATING_THRESHOLD = 4.8
SENTIMENTS = ("positive", "neutral", "negative")

# GPS-tracked services and the ping interval in minutes.
TRACKED_SERVICES = ("walk_30", "walk_60")
PING_INTERVAL_MIN = 2
