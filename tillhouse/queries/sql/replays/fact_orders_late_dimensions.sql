SELECT * EXCLUDE (email) FROM wave_facts
