"""Marketing analytics on Spark, measuring how ad spend converts into leads and booked calls."""

__version__ = "0.1.0"
