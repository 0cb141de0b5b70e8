"""Sinks for job output. A job never deletes anything except its own failed staged writes."""
