"""Table-level operators: cleaning, dimensions, fact, checks and analyses."""
