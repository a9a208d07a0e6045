"""Batch jobs that read and write persisted tables. Each job is safe to rerun after an interruption."""
