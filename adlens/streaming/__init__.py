"""Structured Streaming jobs that keep reports and labels current as data arrives."""
