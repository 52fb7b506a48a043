"""Generic DataFrame operators used to build the jobs. They contain no shop-specific logic."""
