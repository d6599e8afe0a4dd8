"""Multi-step jobs that read stored tables, write results and can be rerun."""
