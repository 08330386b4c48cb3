"""Column functions and the small per-row payload helpers."""
