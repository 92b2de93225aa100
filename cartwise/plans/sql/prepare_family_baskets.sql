WITH $prepared_sessions
FROM merged_sessions
