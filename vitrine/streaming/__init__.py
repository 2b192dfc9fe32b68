"""Structured Streaming versions of the continuous flows.

Each ``run_*`` function starts (or resumes, from ``checkpoint``) one
streaming query over files arriving in a folder, writes to a sink with
exactly-once semantics, and returns the running query.
"""
