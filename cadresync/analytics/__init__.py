"""Audits, histories, reports and record matching over the feeds and the stored tables."""
