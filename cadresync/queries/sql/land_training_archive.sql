SELECT e.*, year(moment)::INTEGER AS start_year FROM training_entries e LEFT JOIN response_dates ON text = mulai
