"""Tests for the fleetlake package."""
