"""Website page view and visitor analytics from access logs."""
