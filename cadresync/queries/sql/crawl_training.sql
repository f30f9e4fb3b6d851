SELECT * EXCLUDE (response_id) FROM crawled_requests JOIN training_entries USING (response_id)
