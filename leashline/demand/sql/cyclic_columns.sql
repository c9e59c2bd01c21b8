-- Part of a select list.
sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos
