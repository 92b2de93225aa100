owned AS (
    SELECT DISTINCT user_id, TRY_CAST(substr(token, 3) AS BIGINT) AS family_no
    FROM (SELECT user_id, unnest(string_split(item_list, ' ')) AS token FROM stored_histories)
    WHERE user_id <> '' AND regexp_full_match(token, 'f-[0-9]{1,18}')
)
