"""Utilities for reading from the data lake and writing results."""
