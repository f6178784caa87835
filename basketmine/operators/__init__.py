"""DataFrame operators: baskets, item tables, mining, projections, patterns, sketches."""
