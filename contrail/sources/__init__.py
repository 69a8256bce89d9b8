"""Where rows come from and go to: input tables, CSV deliveries, the versioned lake."""
