"""Streaming versions of the ledger, application, sheet and reply jobs."""
