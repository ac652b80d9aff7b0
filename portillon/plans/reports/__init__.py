"""Read-only report queries. Each aggregates before joining and looks up names last."""
