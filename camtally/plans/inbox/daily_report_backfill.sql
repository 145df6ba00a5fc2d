-- The new top 25 of every date on which the valid deliveries change a count.
WITH valid AS (
    SELECT * FROM detection_inbox
    WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL
        AND detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL
        AND coalesce(length(item_name), 0) <= 5000),
everything AS (
    SELECT * FROM detections
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_oid, batch_no, timestamp_received) FROM valid),
kept_before AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
kept_after AS (
    SELECT * FROM everything
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
counts_before AS (
    SELECT epoch_ms(timestamp_detected)::DATE AS report_date, geographical_location_oid, item_name,
        count(*) AS detection_count
    FROM kept_before GROUP BY ALL),
counts_after AS (
    SELECT epoch_ms(timestamp_detected)::DATE AS report_date, geographical_location_oid, item_name,
        count(*) AS detection_count
    FROM kept_after GROUP BY ALL),
changed AS (
    (FROM counts_before EXCEPT FROM counts_after)
    UNION (FROM counts_after EXCEPT FROM counts_before))
SELECT report_date,
    row_number() OVER (
        PARTITION BY report_date
        ORDER BY detection_count DESC, geographical_location_oid, item_name NULLS FIRST
    )::INTEGER AS item_rank,
    geographical_location_oid, item_name, detection_count
FROM counts_after WHERE report_date IN (SELECT report_date FROM changed)
QUALIFY item_rank <= 25
