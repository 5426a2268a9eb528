"""Batch jobs and reports, organized by domain.

In each domain, ``queries`` binds the jobs to the tables in a data directory. Where a query can be
expressed in SQL, a ``.sql`` file of the same name specifies its result.
"""
