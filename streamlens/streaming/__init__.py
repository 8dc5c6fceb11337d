"""Structured Streaming forms of the jobs: replays, exports, relays and
stateful per-batch jobs that keep their state in the checkpoint folder."""
