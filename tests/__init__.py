"""Test suite for labelmill."""
