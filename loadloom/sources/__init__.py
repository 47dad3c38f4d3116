"""Reading, decoding and storing tables."""
