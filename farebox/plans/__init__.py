"""Composed trip-warehouse jobs built from the general operators."""
