"""Table-level plans: reports, metrics, ordering helpers and whole-run jobs."""
