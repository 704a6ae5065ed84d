"""Structured Streaming jobs and the upsert into stored tables they share with batch loads."""
