-- Rows and distinct ids per UTC hour and location.
SELECT epoch_ms(date_trunc('hour', epoch_ms(timestamp_detected))) AS hour_start,
    geographical_location_oid, count(*) AS row_count, count(DISTINCT detection_oid) AS id_count
FROM detections GROUP BY ALL
