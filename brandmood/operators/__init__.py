"""DataFrame transformations used by the ingest jobs and reports.

Building a large column expression takes hundreds of JVM calls, which would consume much of a one-second micro-batch.
Expressions reused by streaming queries are therefore built once, by functions decorated with ``@cache``.
"""
