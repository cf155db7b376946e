"""Readers for landed raw extracts, cause-code lookups and processed exports."""
