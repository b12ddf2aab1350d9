"""Compositions of the operators into whole results and scheduled jobs."""
