"""DataFrame-to-DataFrame operators: dedupe, validation, key checks, merges."""
