"""Configured jobs and the named queries built from the library's operators."""
