WITH RECURSIVE $family_events,
sales AS (
    SELECT DISTINCT user_id, family_no, day_no
    FROM family_events
    WHERE event_type = 'SALE' AND user_id <> '' AND day_no IS NOT NULL
),
minimum AS (SELECT greatest(7, ceil(count(DISTINCT user_id) / 1000)) AS needed FROM sales),
completed AS (
    SELECT DISTINCT user_id, CAST([] AS BIGINT[]) AS families, -1 AS finished_on FROM sales
    UNION ALL
    SELECT user_id, families, finished_on
    FROM (
        SELECT user_id, list_append(families, family_no) AS families, min(day_no) AS finished_on
        FROM completed JOIN sales USING (user_id)
        WHERE day_no > completed.finished_on AND len(completed.families) < 4
        GROUP BY user_id, completed.families, family_no
    ), minimum
    QUALIFY count(*) OVER (PARTITION BY families) >= needed
)
SELECT CAST(len(families) AS INTEGER) AS k, CAST(families AS VARCHAR) AS family_sequence,
    count(*) AS support
FROM completed
WHERE len(families) > 1
GROUP BY families
