"""Tests for the relaylens library."""
