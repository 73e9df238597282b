"""Verification, classification and ingestion of booking and CRM webhook requests."""
