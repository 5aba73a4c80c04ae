"""Network planning reports at site or site-pair grain."""
