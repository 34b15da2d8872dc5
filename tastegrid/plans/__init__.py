"""Partitioning strategies that keep tasks balanced under data skew."""
