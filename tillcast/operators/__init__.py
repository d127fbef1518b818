"""Reusable DataFrame transformations for the plans, jobs and reports."""
