WITH RECURSIVE tokens AS (
    SELECT field[3] AS basket, unnest(string_split(replace(field[4], 'p-', ''), ',')) AS token
    FROM (SELECT regexp_split_to_array(line_text, '[ \t\n\v\f\r]+') AS field FROM log_lines)
),
baskets AS (
    SELECT DISTINCT 0 AS scope, basket, TRY_CAST(token AS BIGINT) AS item
    FROM tokens
    WHERE regexp_full_match(token, '[0-9]{1,18}')
),
$default_minimum,
$falling_frequent,
$mined_rules
SELECT k, CAST(antecedent AS VARCHAR) AS antecedent, CAST(superset AS VARCHAR) AS superset,
    confidence
FROM mined_rules
