-- The 25 supplier and return flag pairs that most often ship an order's first line.
WITH kept AS (
    SELECT * FROM lineitem
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey
        ORDER BY l_shipdate NULLS FIRST, l_suppkey NULLS FIRST, l_returnflag NULLS FIRST) = 1),
ranked AS (
    SELECT l_suppkey, l_returnflag, row_number() OVER (
        ORDER BY count(*) DESC, l_suppkey NULLS FIRST, l_returnflag NULLS FIRST
    )::INTEGER AS flag_rank
    FROM kept GROUP BY l_suppkey, l_returnflag)
SELECT s_name AS supplier_name, flag_rank, l_returnflag AS flag
FROM ranked LEFT JOIN supplier ON s_suppkey = l_suppkey
WHERE flag_rank <= 25
