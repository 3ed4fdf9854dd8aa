"""Reusable DataFrame operators: document parsing, decoding, picking the
current row per key, conforming to a declared schema, and version ranges."""
