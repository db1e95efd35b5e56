"""Reusable DataFrame operators: selections, top-n, allocation, debouncing."""
