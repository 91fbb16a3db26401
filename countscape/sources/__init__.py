"""Readers and writers: raw files, the portal, snapshots and versioned tables."""
