"""DataFrame-to-DataFrame operators: decode, flatten, upsert and reports."""
