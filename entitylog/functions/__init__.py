"""Column functions: strict JSON and scalar extraction, hashes and buckets, event times, naming."""
