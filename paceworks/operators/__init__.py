"""Reusable DataFrame operators the reporting jobs are composed from."""
