"""Cross-system customer journeys that link leads, video views and bookings by email."""
