"""Streaming jobs. Each processes the available input and resumes from its workspace on the next run."""
