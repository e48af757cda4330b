"""Statistical models of prices and incomes."""
