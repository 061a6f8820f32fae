"""Operators that prepare training data: formatting, extraction, de-duplication, mixing."""
