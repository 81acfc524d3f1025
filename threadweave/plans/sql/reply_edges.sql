{latest_clean}
SELECT id AS src, parent_id AS dst FROM latest
