"""Jobs that ingest trips from files through the message log into tables, and maintain those tables."""
