"""DataFrame-to-DataFrame operators: cleaners, run finders, prices and reports."""
