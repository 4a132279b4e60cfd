SELECT source_file, line_no, event_time, event_date, event_hour, is_delayed FROM keyed
