"""Sales, customer, seller and delivery reports over the normalized tables."""
