"""Sensitive data detection, column encryption, access control analysis and parameterized lookups."""
