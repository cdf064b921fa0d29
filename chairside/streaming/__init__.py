"""Structured Streaming jobs over the visit feed and the patient change stream."""
