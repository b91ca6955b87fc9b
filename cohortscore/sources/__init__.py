"""Readers and writers for cohort files, stored tables and the shared working directory."""
