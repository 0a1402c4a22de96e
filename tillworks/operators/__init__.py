"""Generic DataFrame operators, independent of the retail domain and the source feed."""
