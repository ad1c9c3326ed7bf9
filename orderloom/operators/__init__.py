"""Generic DataFrame operators. Sales rules are passed in as configuration; see `queries`."""
