"""Relational building blocks of a lapse report: cleaning, matching, rules and rollups."""
