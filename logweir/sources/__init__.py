"""Readers and writers for log files, the hostname lookup, stage tables, run ledgers, reports and scratch space."""
