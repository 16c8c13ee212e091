"""Readers and writers for exports, order tables, policy files, snapshots and scratch space."""
