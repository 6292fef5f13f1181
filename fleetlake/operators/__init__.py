"""DataFrame transformations. Dates and thresholds are passed in as arguments."""
