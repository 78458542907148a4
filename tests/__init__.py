"""Tests for tenurekit."""
