"""The standard reports over the order table and the line table."""
