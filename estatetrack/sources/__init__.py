"""Readers of the stored tables and writers of the job outputs."""
