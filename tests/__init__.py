"""Tests for the library. All rows they build are synthetic and contain no real names, addresses or numbers."""
