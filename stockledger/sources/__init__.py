"""Reading the shop's tables and writing versioned outputs."""
