"""Batch pipelines, with one package per domain.

In each package, the domain modules define DataFrame transformations, `jobs` runs them as
restartable jobs against a table store, and `queries` runs a job on a directory of source tables
and returns the result.
"""
