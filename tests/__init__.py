"""Test suite for sortyard."""
