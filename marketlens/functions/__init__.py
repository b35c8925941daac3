"""Shared column expressions (order lifecycle terms, exact rounding) and parameter lookups."""
