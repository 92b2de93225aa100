WITH $history_offers,
offered AS (
    SELECT basket AS user_id, item AS family_no, max(confidence) AS merit
    FROM offers
    WHERE rule_set = 'baseline' AND confidence IS NOT NULL
    GROUP BY ALL
),
popular AS (
    SELECT family_no, count(*) AS merit,
        row_number() OVER (ORDER BY count(*) DESC, family_no) AS place
    FROM owned
    GROUP BY family_no
),
reach AS (
    SELECT user_id, unnest(range(1, count(family_no) + 11)) AS place
    FROM (SELECT DISTINCT user_id FROM stored_histories WHERE user_id <> '')
        LEFT JOIN owned USING (user_id)
    GROUP BY user_id
),
choices AS (
    SELECT user_id, family_no, merit, 'rule' AS origin FROM offered
    UNION ALL
    SELECT user_id, family_no, merit, 'popular'
    FROM reach JOIN popular USING (place)
        ANTI JOIN owned USING (user_id, family_no)
        ANTI JOIN offered USING (user_id, family_no)
)
SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY origin <> 'rule', merit DESC, family_no)
        AS INTEGER) AS slot,
    family_no, origin
FROM choices
QUALIFY slot <= 5
