SELECT row_key, salt, time_ms, event_type, aid, uid
FROM records JOIN (SELECT printf('%02x', range) AS salt FROM range(256))
    ON row_key >= salt || '|20240301000000000' AND row_key < salt || '|20240308000000000'
