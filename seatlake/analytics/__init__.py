"""Reports and marts on sales, customers, the fleet and the route network."""
