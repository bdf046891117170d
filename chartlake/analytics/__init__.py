"""Analyses beyond the marts: lipids, vaccines, vital signs, activity, cohorts and extracts."""
