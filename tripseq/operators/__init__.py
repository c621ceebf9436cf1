"""Per-user feature operators: DataFrame in, one row per user out."""
