"""Structured Streaming jobs over the live feed. Each resumes from its checkpoint on restart."""
