"""Jobs: read the raw tables from a data folder and run one analysis end to end."""
