SELECT CAST(m AS DATE) AS month, f.path, f.size_bytes
FROM range(DATE '2005-12-01', DATE '2007-01-01', INTERVAL 1 MONTH) t(m)
JOIN archive_files f ON f.path = 'RC_' || strftime(m, '%Y-%m') || '.bz2'
