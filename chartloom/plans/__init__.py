"""End-to-end jobs that read, transform and write. Each is idempotent and safe to rerun after an interruption."""
