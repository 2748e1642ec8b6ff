"""Column expressions for text cleaning, numeric parsing, geographic codes and the index formula."""
