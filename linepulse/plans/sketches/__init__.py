"""Approximate reports built on fixed-size sketches with a small, bounded error."""
