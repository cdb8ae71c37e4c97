"""Readers for the bank's tables and monthly file sets."""
