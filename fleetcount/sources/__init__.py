"""Readers for the fleet's tables, message topics and footage archives."""
