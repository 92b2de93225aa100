$session_baskets,
$default_minimum,
$falling_frequent
