"""DataFrame -> DataFrame building blocks: cleaning, periods, features, gaps, models and reports."""
