"""Jobs that consume and publish keyed text records through a message broker."""
