"""Word frequency jobs for plain text."""
