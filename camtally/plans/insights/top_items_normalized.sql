-- Each location's five leading labels. DuckDB lower-cases letter by letter, so this differs from
-- Unicode's full rules for a final sigma and a dotted capital I.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
labels AS (
    SELECT geographical_location_oid,
        trim(regexp_replace(lower(nfc_normalize(item_name)), '[ \t\r\n]+', ' ', 'g'), ' ')
            AS item_label,
        count(*) AS detection_count, count(DISTINCT item_name) AS spelling_count
    FROM kept WHERE item_label <> '' GROUP BY ALL)
SELECT geographical_location_oid,
    row_number() OVER (
        PARTITION BY geographical_location_oid ORDER BY detection_count DESC, item_label
    )::INTEGER AS item_rank,
    item_label, detection_count, spelling_count
FROM labels
QUALIFY item_rank <= 5
