"""Reading and writing tables: scans, versioned snapshots and CSV export."""
