"""Media mix, forecasting and predictive models for bookings, leads and viewers."""
