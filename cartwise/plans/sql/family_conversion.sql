WITH $interactions
SELECT family_no, count(*) FILTER (i.viewed) AS viewed, count(*) FILTER (i.bought) AS bought,
    count(*) FILTER (i.viewed AND i.bought) AS converted,
    count(*) FILTER (i.viewed AND i.bought) / nullif(count(*) FILTER (i.viewed), 0) AS conversion
FROM interactions i
GROUP BY family_no
