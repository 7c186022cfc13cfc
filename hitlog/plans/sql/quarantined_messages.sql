-- Records that cannot be placed in time, with their payload text.
WITH @parsed_messages@
SELECT "partition", "offset", "timestamp", raw FROM parsed_messages WHERE time IS NULL
