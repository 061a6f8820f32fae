"""Structured Streaming versions of the log reports: incremental, restartable, exactly once."""
