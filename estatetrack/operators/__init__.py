"""DataFrame-to-DataFrame jobs over pages, snapshots and history."""
