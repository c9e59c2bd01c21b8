SELECT row_index, booking_id, scheduled_at, split FROM ({{pricing_rows}})
