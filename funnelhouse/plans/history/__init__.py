"""History jobs that use hourly snapshots to track changes a full refresh would overwrite."""
