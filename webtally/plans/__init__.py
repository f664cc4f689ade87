"""Read-only reports over the whole log."""
