WITH RECURSIVE tokens AS (
    SELECT basket, unnest(regexp_split_to_array(replace(families, 'f-', ''), '[; ]')) AS token
    FROM (SELECT families, row_number() OVER () AS basket FROM family_transactions)
),
baskets AS MATERIALIZED (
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
