"""Operators for preparing training text: filtering, de-duplication, mixing, scoring, encoding."""
