"""Jobs: read a source folder of exports, run the operators, write and return tables."""
