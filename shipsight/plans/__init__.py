"""Runnable jobs over a folder of raw feeds."""
