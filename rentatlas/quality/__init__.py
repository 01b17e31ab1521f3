"""Data quality checks and recovery for landed records that the jobs would drop, duplicate or parse incorrectly."""
