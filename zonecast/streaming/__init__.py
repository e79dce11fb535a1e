"""Structured Streaming jobs. Each job maintains tables in a workspace and recovers from it on restart."""
