"""Column expressions: text cleaning, tokenising, site labels, links and vector math."""
