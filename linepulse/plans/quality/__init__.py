"""Data quality checks, quarantine and diagnostic reports for failed checks."""
