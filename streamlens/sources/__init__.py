"""Readers: stored tables, landed text files, message-log topics and replays."""
