"""Shared test utilities: synthetic data, brute-force algorithms and comparison helpers."""
