"""Analyses of seasons, careers, laps, pit stops and rivalries."""
