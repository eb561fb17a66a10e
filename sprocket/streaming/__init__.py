"""Structured Streaming jobs: continuous cleansing into silver, running daily
totals and incremental customer merges. Each keeps its progress in a
checkpoint folder so a stopped job resumes where it left off."""
