WITH salts AS (
    SELECT 'list' AS setting, unnest(['00', '0a', '7f', 'gu']) AS salt
    UNION ALL
    SELECT 'decimal', printf('%02d', range) FROM range(100)
    UNION ALL
    SELECT 'hex', printf('%02x', range) FROM range(256)
)
SELECT setting, salt, count(row_key) AS row_count, count(DISTINCT uid) AS uid_count
FROM salts LEFT JOIN records ON row_key >= salt || '|20240301000000000' AND row_key < salt || '|20240308000000000'
GROUP BY setting, salt
UNION ALL
SELECT 'none', row_key[1:2], count(*), count(DISTINCT uid) FROM records GROUP BY ALL
