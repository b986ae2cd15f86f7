"""Jobs that bind operators to the tables of a data folder."""
