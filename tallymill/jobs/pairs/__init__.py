"""Joins, set operations and statistics over keyed amounts from two sources."""
