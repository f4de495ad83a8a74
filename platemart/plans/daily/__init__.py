"""Daily sales series and the modelling tables built from them."""
