"""Row-level audit logging, change history and rollback."""
