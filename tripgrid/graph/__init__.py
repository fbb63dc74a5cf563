"""Iterative graph algorithms over edge DataFrames with integer node IDs."""
