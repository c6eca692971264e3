"""DataFrame operators: versions and state, skew handling, top-n, schema discovery, privacy, reports."""
