"""Shared column expressions, exact ranking and small statistics."""
