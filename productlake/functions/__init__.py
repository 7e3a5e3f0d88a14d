"""Column expressions for text cleaning, parsing the shop's formats and extracting fields from HTML."""
