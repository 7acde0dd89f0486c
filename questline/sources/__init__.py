"""Reading the inputs, parsing raw catalog responses and writing tables."""
