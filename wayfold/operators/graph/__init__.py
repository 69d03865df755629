"""Dependency graph operators, where an edge ``(src, dst)`` means that ``src`` must run before ``dst``."""
