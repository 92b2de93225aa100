search AS (SELECT 4 AS max_k, 1 AS fall),
$frequent
