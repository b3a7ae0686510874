"""Structured Streaming jobs.

Each job is a `StreamJob`: construct it with the rules and a `RunConfig`, call `start` with a
stream, and read its output so far with `result`. No job uses a watermark, because every post must
be counted no matter how late it arrives.
"""
