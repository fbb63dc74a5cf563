"""Models trained on trip data. Fitted models are stored as DataFrames, so they can be any size."""
