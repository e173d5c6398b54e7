"""DataFrame operators: record transforms, word counting, topic checks,
consumer positions, changelog reading, count tables and sketches."""
