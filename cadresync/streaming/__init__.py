"""Structured Streaming jobs. None uses a watermark, because records may arrive weeks late."""
