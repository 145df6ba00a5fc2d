-- Per pair, the ids that expire on 15 January 2024, and the rows and ids that stay.
WITH firsts AS (
    SELECT *, timestamp_detected < epoch_ms(TIMESTAMP '2024-01-15') AS expires FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST) = 1),
entries AS (
    SELECT geographical_location_oid, item_name, epoch_ms(timestamp_detected)::DATE AS day,
        CASE WHEN expires THEN 'expired id' ELSE 'retained id' END AS kind
    FROM firsts
    UNION ALL
    SELECT geographical_location_oid, item_name, NULL, 'retained row' FROM detections
    WHERE detection_oid IN (SELECT detection_oid FROM firsts WHERE NOT expires))
SELECT geographical_location_oid, item_name,
    count(*) FILTER (kind = 'expired id') AS expired_count,
    count(DISTINCT day) FILTER (kind = 'expired id') AS expired_days,
    count(*) FILTER (kind = 'retained row') AS retained_rows,
    count(*) FILTER (kind = 'retained id') AS retained_count
FROM entries GROUP BY ALL
