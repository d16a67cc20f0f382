"""Jobs that read the raw tables from a folder and run the operators, and the batch phases."""
