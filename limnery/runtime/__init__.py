"""What every job needs whatever its subject: a session, shared storage, and Python code in tasks."""
