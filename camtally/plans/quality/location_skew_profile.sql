-- Each location's part in the rows of each feed.
WITH loads AS (
    SELECT 'detections' AS table_name, geographical_location_oid, count(*) AS row_count
    FROM detections GROUP BY ALL
    UNION ALL
    SELECT 'surge_detections', geographical_location_oid, count(*)
    FROM surge_detections GROUP BY ALL)
SELECT *, (row_number() OVER by_load)::INTEGER AS load_rank,
    row_count / sum(row_count) OVER feed AS row_share,
    sum(row_count) OVER by_load / sum(row_count) OVER feed AS running_share,
    row_count / median(row_count) OVER feed AS times_median
FROM loads
WINDOW feed AS (PARTITION BY table_name),
    by_load AS (
        PARTITION BY table_name ORDER BY row_count DESC, geographical_location_oid NULLS FIRST)
