"""Message format and batch audits for the sensor topic."""
