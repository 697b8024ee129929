"""Reports over stored readings and stored window aggregates."""
