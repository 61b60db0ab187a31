"""Jobs that chain operators and store layers, and ready-made queries over a folder of tables."""
