"""Data quality checks that can fail a build, and diagnostics for issues those checks don't catch."""
