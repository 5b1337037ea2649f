"""Skew-resistant operators for cases where a plain window or join would overload one task."""
