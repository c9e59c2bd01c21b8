SELECT parsed.* EXCLUDE (reject_reason, line_id), line_id
FROM ({{ingest_booking_csv}}) parsed JOIN booking_feed USING (line_id)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY exported_at DESC, line_id DESC) = 1
