"""Jobs for multi-snapshot history tables with late-arriving and corrected records."""
