-- Each pair's least and greatest possible count, and its certain place in or out of the top 25.
WITH claims AS (
    SELECT geographical_location_oid, item_name, count(*) OVER (PARTITION BY detection_oid) AS pairs
    FROM (SELECT DISTINCT detection_oid, geographical_location_oid, item_name FROM detections)),
bounds AS (
    SELECT geographical_location_oid, item_name, count(*) FILTER (pairs = 1) AS min_count,
        count(*) AS max_count
    FROM claims GROUP BY ALL)
SELECT *,
    min_count > 0
        AND (SELECT count(*) - 1 FROM bounds WHERE max_count >= own.min_count) < 25 AS surely_in,
    (SELECT count(*) FROM bounds WHERE min_count > own.max_count) >= 25 AS surely_out
FROM bounds AS own
