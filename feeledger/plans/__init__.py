"""Runnable jobs: each reads the stored tables under a root folder and returns one result."""
