"""Validation queries for records from the event topic."""
