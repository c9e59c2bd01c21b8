SELECT *
FROM (SELECT day_of_week, printf('h%02d', hour_of_day) AS heading FROM ({{completed_bookings}}))
PIVOT (count(*) FOR heading IN (
    'h06', 'h07', 'h08', 'h09', 'h10', 'h11', 'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20'
))
