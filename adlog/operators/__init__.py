"""Table-level operators: funnels, region counts, app reports, identity, linking, areas and tags."""
