"""CRM leads: deduplicated storage, owner enrichment, alerting and change tracking."""
