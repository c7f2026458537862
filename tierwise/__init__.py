"""Rank a retail bank's customers for a new investment app using Spark."""
