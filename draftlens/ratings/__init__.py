"""Iterative algorithms on the team matchup and champion co-occurrence graphs."""
