"""Utilities that keep joins, ranks and medians distributed under heavy data skew."""
