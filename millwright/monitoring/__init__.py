"""Pipeline monitoring reports built from the audit log, file notifications and raw feed."""
