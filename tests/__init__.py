"""Tests for the warehouse. All people, addresses and phone numbers are fictional."""
