"""Reusable row-level column expressions that require no shuffle."""
