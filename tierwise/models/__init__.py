"""Feature preparation, adoption classifiers and recalibration of the business rules."""
