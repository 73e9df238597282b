"""Advertising spend: ingest the publisher's daily reports and deduplicate them into daily amounts."""
