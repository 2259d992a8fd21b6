"""Streaming reconciliation checks that run while both systems are live.

A wash can be reported years late and late data must not be dropped, so no stream sets a watermark.
State is limited to a few fixed fields per key. Every stream resumes from its checkpoint, and writes
are idempotent: replaying a micro-batch leaves the stored table unchanged.
"""
