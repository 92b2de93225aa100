minimum AS (
    SELECT scope, count(DISTINCT basket) AS total,
        CAST(greatest(7, ceil(count(DISTINCT basket) / 5000)) AS BIGINT) AS needed
    FROM baskets
    GROUP BY scope
)
