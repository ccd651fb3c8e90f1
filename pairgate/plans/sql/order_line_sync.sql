WITH arrivals AS (
    SELECT *, row_number() OVER arrival AS place, side != lag(side) OVER arrival AS switches,
        (epoch_us(moment) - lag(epoch_us(moment)) OVER arrival) // 1000000 AS gap_s
    FROM (
        SELECT o_orderkey AS order_key, 'order' AS side, o_orderdate AS moment FROM orders
        UNION ALL
        SELECT l_orderkey, 'line', l_shipdate FROM lineitem
    )
    WHERE moment IS NOT NULL
    WINDOW arrival AS (PARTITION BY order_key ORDER BY moment, side DESC)
)
SELECT order_key, arg_min(side, place) AS first_side, count(DISTINCT side) = 2 AS joined,
    arg_min(gap_s, place) FILTER (switches) AS wait_s,
    coalesce(min(place) FILTER (switches) - 1, count(*)) - 1 AS replaced,
    coalesce(count(*) - min(place) FILTER (switches), 0) AS dropped
FROM arrivals
GROUP BY order_key
