"""Graph algorithms over edge DataFrames with ``source`` and ``target`` columns.

Every step is materialized to shared storage, which keeps query plans short and limits
recomputation after an executor failure to one step.
"""
