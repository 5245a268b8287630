"""Readers: stored tables, message logs and brokers, landed files, documents."""
