WITH RECURSIVE cells AS (
    SELECT floor(lat * 500)::BIGINT AS cell_row, floor(lng * 500)::BIGINT AS cell_col,
           count(DISTINCT booking_id) AS walks, row_number() OVER (ORDER BY cell_row, cell_col) AS id
    FROM gps_traces
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT (lat = 0 AND lng = 0)
    GROUP BY cell_row, cell_col
    HAVING walks >= 3
),
links AS (
    SELECT a.id AS source, b.id AS target
    FROM (SELECT *, unnest(range(9)) AS step FROM cells) a
    JOIN cells b ON b.cell_row = a.cell_row + step // 3 - 1 AND b.cell_col = a.cell_col + step % 3 - 1
),
-- Each cell keeps taking the smallest label among its neighbours until nothing changes.
labels(id, area) USING KEY (id) AS (
    SELECT id, id FROM cells
    UNION ALL
    SELECT target, min(changed.area)
    FROM labels changed
    JOIN links ON source = changed.id
    JOIN recurring.labels known ON known.id = target AND changed.area < known.area
    GROUP BY target
)
SELECT cells.cell_row, cells.cell_col, cells.walks, smallest.cell_row AS area_row, smallest.cell_col AS area_col,
       count(*) OVER (PARTITION BY area) AS area_cells
FROM cells JOIN labels ON cells.id = labels.id JOIN cells smallest ON smallest.id = area
