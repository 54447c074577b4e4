"""Lazy query plans for the audit and related analyses; they write no output.

Each module defines transformations on typed DataFrames, followed by the named queries that apply
them to the tables in a directory. The ``sql`` directory has equivalent plain SQL for the tests.
"""
