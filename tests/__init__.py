"""Tests for the merchlake jobs. All data created by the tests is synthetic."""
