"""Reporting tables over bookings, spend and leads."""
