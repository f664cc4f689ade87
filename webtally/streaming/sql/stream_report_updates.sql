SELECT aid, report_date, counter_name, counter_value, last_set_id FROM stated_counters
