"""Short-term-rental analytics on Spark: cleaning, free-day runs, availability and review reports."""
