"""Tests for the number of rows each job shuffles."""
