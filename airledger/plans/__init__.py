"""Pipelines that orchestrate several jobs: the daily load and the month-end run."""
