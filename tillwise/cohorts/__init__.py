"""Cohorts: customers grouped by the month of their first purchase."""
