"""Read-only reports that inspect a database state or compare two states."""
