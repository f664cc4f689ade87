SELECT
    row_key, uid, report_date AS event_date, profiles.uid IS NOT NULL AS has_profile, reg_time,
    profiles.aid AS reg_aid, (report_date - reg_date)::INT AS age_days
FROM user_events LEFT JOIN profiles USING (uid)
