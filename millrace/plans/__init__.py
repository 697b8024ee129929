"""Scheduled batch jobs that export, verify, repair and expire stored tables."""
