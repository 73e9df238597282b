"""Bookings pipeline: raw event flattening, channel attribution and table maintenance."""
