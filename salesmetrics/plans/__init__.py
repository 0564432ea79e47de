"""Composed jobs: dashboard and notebook runs, and the runnable job entry points."""
