"""Where rows come from and go to: input tables, staged tables, the page cache."""
