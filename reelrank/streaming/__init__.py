"""Structured Streaming jobs.

These take the same arguments as the batch jobs, plus a `stream` setting. By default, a job replays the archived
topic in its input store, stops once it has caught up, and returns its output table. Given live topics and a trigger
interval, it runs until stopped. Restarting a job with the same output store resumes where it left off.
"""
