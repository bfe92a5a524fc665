"""DataFrame -> DataFrame operators: star builders, keys, constraints,
ordered scans, top-k, sketches and graph ranking."""
