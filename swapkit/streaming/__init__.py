"""Incremental and streaming maintenance of the cleaned event table and the
monthly tables derived from it."""
