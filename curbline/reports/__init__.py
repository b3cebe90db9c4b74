"""Reports on demand, fares and routes, computed from the stored tables."""
