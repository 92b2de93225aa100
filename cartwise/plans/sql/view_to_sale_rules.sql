WITH $interactions,
views AS (
    SELECT session_id, family_no, count(*) OVER (PARTITION BY family_no) AS viewing_sessions
    FROM interactions
    WHERE viewed
)
SELECT v.family_no AS viewed_family, s.family_no AS bought_family, count(*) AS support,
    viewing_sessions, 100 * (count(*) / viewing_sessions) AS confidence
FROM views v JOIN interactions s USING (session_id)
WHERE s.bought AND s.family_no <> v.family_no
GROUP BY v.family_no, s.family_no, viewing_sessions
HAVING count(*) >= (SELECT needed FROM minimum)
