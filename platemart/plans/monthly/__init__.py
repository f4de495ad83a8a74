"""Monthly panels of the market, its segments and its type codes."""
