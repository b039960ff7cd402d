"""Streaming jobs: restartable replays, state-store tables, live timers, user window code on streams."""
