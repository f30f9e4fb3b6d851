SELECT * FROM logged_attendances SEMI JOIN crawled_requests USING (response_id)
