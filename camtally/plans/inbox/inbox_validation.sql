-- Each delivery's gravest fault and its number of faults.
WITH checked AS (
    SELECT delivery_oid, batch_no, [fault FOR fault IN [
        CASE WHEN detection_oid IS NULL THEN 'missing_id' END,
        CASE WHEN geographical_location_oid IS NULL THEN 'missing_location' END,
        CASE WHEN video_camera_oid IS NULL THEN 'missing_camera' END,
        CASE WHEN timestamp_detected IS NULL THEN 'missing_time' END,
        CASE WHEN length(item_name) > 5000 THEN 'item_too_long' END
    ] IF fault IS NOT NULL] AS faults
    FROM detection_inbox)
SELECT delivery_oid, batch_no, coalesce(faults[1], 'accepted') AS outcome,
    len(faults)::INTEGER AS fault_count
FROM checked
