WITH $interactions
SELECT a.family_no AS family_a, b.family_no AS family_b, count(*) AS compared,
    count(*) FILTER (a.bought <> b.bought) AS bought_one,
    count(*) FILTER (a.bought AND b.bought) AS bought_both
FROM interactions a JOIN interactions b USING (session_id)
WHERE a.viewed AND b.viewed AND a.family_no < b.family_no
GROUP BY a.family_no, b.family_no
HAVING compared >= (SELECT needed FROM minimum) AND bought_one > 4 * bought_both
