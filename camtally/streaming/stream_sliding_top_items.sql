-- The three items with the most distinct ids in each sliding hour.
WITH windowed AS (
    SELECT (floor(timestamp_detected / 900000)::BIGINT - unnest([0, 1, 2, 3])) * 900000
        AS window_start, item_name, detection_oid
    FROM detection_inbox
    WHERE detection_oid IS NOT NULL AND item_name IS NOT NULL AND timestamp_detected IS NOT NULL),
counts AS (
    SELECT window_start, item_name, count(DISTINCT detection_oid) AS id_count
    FROM windowed GROUP BY ALL)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY id_count DESC, item_name)::INTEGER
        AS item_rank,
    item_name, id_count
FROM counts
QUALIFY item_rank <= 3
