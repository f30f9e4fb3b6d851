SELECT (SELECT coalesce(max(id), 0) FROM data_diklat) + rank AS id, diklat_id, details.* FROM new_feed_sessions
