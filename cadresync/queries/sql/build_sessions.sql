SELECT diklat_id, details.*, days AS lama_pelatihan FROM feed_sessions
