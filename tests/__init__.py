"""Tests of the rosterflow library."""
