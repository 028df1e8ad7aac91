"""Market basket analysis: product co-occurrence, purchase sequences and customer similarity."""
