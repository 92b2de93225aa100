WITH clicks AS (
    SELECT user_id, ts, event_type,
        CASE WHEN json_valid(props) THEN CAST(json_extract(props, '/k') AS VARCHAR) END AS value,
        ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS session_no,
        CASE WHEN regexp_full_match(value, '[0-9]{1,18}')
            THEN TRY_CAST(value AS BIGINT) END AS product
    FROM clicks
)
SELECT user_id, session_no, min(ts) AS started_at, max(ts) AS ended_at,
    list_sort(list_distinct(list(product))) AS products,
    list_sort(list_distinct(list(if(event_type = 'purchase', product, NULL)))) AS bought
FROM numbered
GROUP BY user_id, session_no
