"""Structured Streaming jobs that keep reports up to date as log rows or dictionary lines arrive."""
