-- The fewest leading pairs that cover each whole percent of the unique detections.
WITH kept AS (
    SELECT * FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected, geographical_location_oid, item_name NULLS FIRST,
            video_camera_oid) = 1),
counts AS (
    SELECT geographical_location_oid, item_name, count(*) AS detection_count
    FROM kept GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY detection_count DESC, geographical_location_oid NULLS FIRST, item_name NULLS FIRST
    )::INTEGER AS item_rank
    FROM counts),
running AS (
    SELECT *, sum(detection_count) OVER (ORDER BY item_rank) AS covered,
        sum(detection_count) OVER () AS total
    FROM ranked)
SELECT wanted::INTEGER AS percent_covered, min(item_rank)::BIGINT AS top_x,
    min(covered)::BIGINT AS covered_count, max(detection_count) AS last_pair_count
FROM range(1, 101) AS percents(wanted) JOIN running ON 100 * covered >= wanted * total
GROUP BY wanted
