"""Incrementally build the user table and daily reports from the keyed log table, one time slice at a time."""
