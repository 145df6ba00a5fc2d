-- Each delivery's time, set back from its receipt by the best delay known for it.
WITH delays AS (
    SELECT *,
        CASE WHEN timestamp_received - timestamp_detected BETWEEN -3600000 AND 2592000000
            THEN timestamp_received - timestamp_detected END AS own
    FROM detection_inbox),
cameras AS (
    SELECT video_camera_oid, quantile_disc(own, 0.5) AS camera FROM delays GROUP BY ALL),
known AS (
    SELECT *, (SELECT quantile_disc(own, 0.5) FROM delays) AS fleet
    FROM delays LEFT JOIN cameras USING (video_camera_oid))
SELECT delivery_oid, timestamp_detected,
    timestamp_received - coalesce(own, camera, fleet, 0) AS timestamp_repaired,
    CASE WHEN own IS NOT NULL THEN 'own'
        WHEN camera IS NOT NULL THEN 'camera'
        WHEN fleet IS NOT NULL THEN 'fleet'
        ELSE 'receiver' END AS time_basis
FROM known
