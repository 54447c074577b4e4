"""Idempotent batch jobs that write their results to an output directory.

Each module ends with its named queries, which run a job in a new working directory and return its
output. The ``sql`` directory contains the equivalent reference SQL used by the tests.
"""
