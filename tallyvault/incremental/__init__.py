"""Tables maintained incrementally from change feeds, shared by batch refreshes and streaming jobs."""
