"""Reusable table operations shared by the reports."""
