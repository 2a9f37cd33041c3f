"""DataFrame -> DataFrame models. Operators never read files or the clock."""
