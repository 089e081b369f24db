"""Column functions: text rules, WKT geometry, planar measures and map projection."""
