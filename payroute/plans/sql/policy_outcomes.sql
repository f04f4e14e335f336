SELECT * EXCLUDE (c_percent) FROM replayed_sessions WHERE c_percent = 4
