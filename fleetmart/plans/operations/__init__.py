"""Flight operations analyses: bookings, rotations, delays and the route network."""
